import pytest

from coursecast.llm.files import open_for_reading, writing


def test_write_is_atomic_and_retry_is_idempotent(tmp_path):
    with pytest.raises(RuntimeError), writing(tmp_path.as_uri(), "part.gz") as stream:
        stream.write(b"half")
        raise RuntimeError("stopped for the test")
    assert all(file.name.startswith(".") for file in tmp_path.iterdir())

    for _ in range(2):
        with writing(tmp_path.as_uri(), "part.gz") as stream:
            stream.write(b"whole")
    with open_for_reading((tmp_path / "part.gz").as_uri()) as stream:
        assert stream.read() == b"whole"
