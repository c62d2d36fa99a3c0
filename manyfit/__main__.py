"""Run any plan from the command line: `python -m manyfit PLAN DATA_DIR [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from manyfit import plans
from manyfit.learning.models import FULL_BUDGET, Budget
from manyfit.operators.handlers import Handlers
from manyfit.previews import QUICK
from manyfit.session import build_session


def discover_plans() -> dict[str, Callable]:
    """Return the public functions of the `plans` package, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def budget(text: str) -> Budget:
    """'full', 'quick', or limits such as 'candidates=10,trees=200,overlap=1'."""
    if text in ("full", "quick"):
        return FULL_BUDGET if text == "full" else QUICK
    return Budget(
        **{
            name: int(limit)
            for name, limit in (item.split("=") for item in text.split(","))
        }
    )


def handlers(text: str) -> Handlers:
    """A numeric and a categorical handler, such as 'standardize/onehot'."""
    return Handlers(*text.split("/"))


def weights(text: str) -> dict[str, float]:
    """Voting models with their weights, such as 'depthwise=2,net=1'."""
    return {
        model: float(weight)
        for model, weight in (item.split("=") for item in text.split(","))
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, exposing the plan's keyword arguments as options."""
    converters = {"budget": budget, "handlers": handlers, "weights": weights}
    parser = argparse.ArgumentParser(
        prog="manyfit", description="Binary classifiers for many tabular datasets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in discover_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned table, which is else shown",
        )
        for param in list(inspect.signature(plan).parameters.values())[2:]:
            converter = converters.get(param.name)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=converter
                or (str if param.default is None else type(param.default)),
                default=param.default,
                help=f"{converter.__doc__ if converter else ''} Default: {param.default}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    plan = options.pop("plan")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("manyfit").setLevel(logging.INFO)
    result = plan(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
