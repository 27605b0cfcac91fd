"""Run a corpus job: `python -m coursecast.llm <job> --data-dir <folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from coursecast.llm import jobs
from coursecast.session import build_session
from coursecast.sources.files import write_report

# Maps each job to the path options it accepts in addition to --data-dir.
JOBS = {
    jobs.archive_pages: ["--output-dir"],
    jobs.page_texts: [],
    jobs.toxicity_scores: [],
    jobs.deduplicated_lines: [],
    jobs.near_duplicates: [],
    jobs.source_mix: [],
    jobs.packed_pieces: ["--tokenizer-file"],
    jobs.stored_tokens: ["--output-dir", "--tokenizer-file"],
    jobs.top_inner_products: [],
    jobs.nearest_neighbours: [],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job, path_options in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for option in path_options:
            subparser.add_argument(option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    result_df = job(build_session(), **options)
    if save_path:
        result_df = write_report(result_df, save_path)
    result_df.show(show_rows, truncate=60)


if __name__ == "__main__":
    main()
