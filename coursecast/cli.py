"""Command-line interface: `python -m coursecast <job> --data-dir <folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from importlib import import_module
from pkgutil import iter_modules
from typing import get_type_hints

from pyspark.sql import DataFrame

from coursecast import plans
from coursecast.models.tuning import Budget
from coursecast.plans import recipes
from coursecast.plans.ingestion import import_exports
from coursecast.schema import SPLITS
from coursecast.session import build_session
from coursecast.settings import Settings
from coursecast.sources.files import write_report

# Dataclass job parameters whose fields are exposed as CLI options.
OPTION_GROUPS = {"settings": Settings, "budget": Budget}
PATH_PARAMETERS = ("output_dir", "study_dir", "step_lists_path")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `coursecast.plans` whose first parameters are `spark, data_dir`."""
    jobs = {}
    for module in iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_job = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if is_job and func.__module__ == module.name and not name.startswith("_"):
                jobs[name] = func
    return dict(sorted(jobs.items()))


def _get_optional_parameters(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _to_option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_command(subparsers, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    subparser = subparsers.add_parser(
        func.__name__,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    subparser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    subparser.add_argument(
        "--save", metavar="PATH", help="also write the result there as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return subparser


def _add_dataclass_options(
    subparser: argparse.ArgumentParser, config_cls: type
) -> None:
    for name, field_type in get_type_hints(config_cls).items():
        subparser.add_argument(
            _to_option_flag(name),
            type=date.fromisoformat if field_type is date else field_type,
            default=getattr(config_cls, name),
            help="default: %(default)s",
        )


def _add_parameter_option(
    subparser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Expose a job parameter as a CLI option if its type is supported."""
    if name in OPTION_GROUPS:
        _add_dataclass_options(subparser, OPTION_GROUPS[name])
    elif name in PATH_PARAMETERS:
        subparser.add_argument(_to_option_flag(name))
    elif name == "recipe":
        subparser.add_argument(_to_option_flag(name), choices=recipes.RECIPES_BY_NAME)
    else:
        is_list = isinstance(default, tuple | range)
        value_type = type(default[0] if is_list else default)
        if value_type in (int, float, str):
            subparser.add_argument(
                _to_option_flag(name),
                type=value_type,
                nargs="+" if is_list else None,
                default=list(default) if is_list else default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coursecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)

    import_parser = _add_command(subparsers, import_exports)
    for split in SPLITS:
        import_parser.add_argument(
            _to_option_flag(split), required=True, help="folder or pattern of ZIP files"
        )
    import_parser.add_argument(
        "--outlier-list", help="a text file with one user id per line"
    )

    for job in discover_jobs().values():
        subparser = _add_command(subparsers, job)
        for name, default in _get_optional_parameters(job).items():
            _add_parameter_option(subparser, name, default)
    return parser


def _build_job_kwargs(job: Callable, options: dict) -> dict:
    param_names = _get_optional_parameters(job).keys()
    kwargs = {name: options[name] for name in param_names & options.keys()}
    for name in param_names & OPTION_GROUPS.keys():
        config_cls = OPTION_GROUPS[name]
        kwargs[name] = config_cls(
            **{field.name: options[field.name] for field in fields(config_cls)}
        )
    if recipe_name := kwargs.get("recipe"):
        kwargs["recipe"] = recipes.with_seed(
            recipes.RECIPES_BY_NAME[recipe_name], kwargs["settings"]
        )
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursecast").setLevel(logging.INFO)
    spark = build_session()
    if options.job == import_exports.__name__:
        export_paths = {split: getattr(options, split) for split in SPLITS}
        result_df = import_exports(
            spark, export_paths, options.data_dir, options.outlier_list
        )
    else:
        job = discover_jobs()[options.job]
        result_df = job(
            spark, options.data_dir, **_build_job_kwargs(job, vars(options))
        )
    if options.save:
        result_df = write_report(result_df, options.save)
    result_df.show(options.show, truncate=60)
