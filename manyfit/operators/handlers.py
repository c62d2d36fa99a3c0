"""Feature preprocessing with a pair of handlers, one for numeric and one for categorical features.

Feature kinds are inferred from the first training row, and each split is scaled with its own statistics. Test
values therefore shift when the test range differs from the training range; `Preprocessor` avoids this, and the
`fit_scope_gap` report measures it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.functions.arrays import collect_sorted
from manyfit.functions.cells import (
    MISSING_CATEGORY,
    hash_category,
    number,
    nullify_missing,
    to_float32,
)
from manyfit.functions.scaling import minmax, summary_stats, standardize
from manyfit.operators.kinds import (
    CATEGORICAL,
    NUMERIC,
    infer_kinds_from_first_row,
    has_kind,
)
from manyfit.operators.ordering import with_positions
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import (
    FEATURE_KEYS,
    ROW_KEYS,
    TEST,
    TRAIN,
    Datasets,
    explode_cells,
    in_split,
)

NONE = "none"
STANDARDIZE = "standardize"
MINMAX = "minmax"
ONEHOT = "onehot"
NATIVE = "native"
NUMERIC_HANDLERS = (NONE, STANDARDIZE, MINMAX)
CATEGORICAL_HANDLERS = (*NUMERIC_HANDLERS, ONEHOT, NATIVE)

_SPLIT_FEATURE = ["dataset", "split", "col_no"]


@dataclass(frozen=True)
class Handlers:
    """The preprocessing strategy for each feature kind.

    'none' passes the numeric value through. 'standardize' imputes the mean and then scales; 'minmax' scales and
    preserves nulls. Categorical features also support 'onehot', which treats missing values as a separate
    category, and 'native', which keeps the numeric code but tells the model that it is unordered.
    """

    numeric: str = NONE
    categorical: str = NONE

    def __post_init__(self):
        if (
            self.numeric not in NUMERIC_HANDLERS
            or self.categorical not in CATEGORICAL_HANDLERS
        ):
            raise ValueError(f"unknown handler pair {self.name}")

    @property
    def name(self) -> str:
        return f"{self.numeric}/{self.categorical}"

    @property
    def scales(self) -> bool:
        return bool({self.numeric, self.categorical} & {STANDARDIZE, MINMAX})

    @property
    def expands(self) -> bool:
        return self.categorical == ONEHOT


PASSTHROUGH_HANDLERS = Handlers(NONE, NONE)
STANDARDIZED_ONEHOT = Handlers(STANDARDIZE, ONEHOT)
HANDLER_SWEEP = tuple(
    Handlers(numeric, categorical)
    for numeric in NUMERIC_HANDLERS
    for categorical in (NONE, MINMAX, ONEHOT)
)


def handled(handler: str, get_field: Callable[[str], Column] = F.col) -> Column:
    """Apply a numeric handler to a cell. `get_field` resolves the cell's `number`, `kind` and `stats`."""
    if handler == STANDARDIZE:
        return standardize(scalable(get_field), get_field("stats"))
    return (
        minmax(scalable(get_field), get_field("stats"))
        if handler == MINMAX
        else get_field("number")
    )


def scalable(get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the value to scale: numeric values unchanged, category codes in single precision."""
    return F.when(get_field("kind") == NUMERIC, get_field("number")).otherwise(
        to_float32(get_field("number"))
    )


@dataclass(frozen=True)
class SplitPreparation:
    """Feature kinds, statistics and one-hot columns, fitted lazily and shared by all handler pairs."""

    datasets: Datasets

    @cached_property
    def kinds(self) -> DataFrame:
        return build_lookup_table(infer_kinds_from_first_row(self.datasets))

    @cached_property
    def statistics(self) -> DataFrame:
        """Summary `stats` of the values to scale, per split and feature."""
        cells = self.datasets.cells.join(self.kinds, FEATURE_KEYS).withColumn(
            "scalable", scalable()
        )
        return build_lookup_table(
            cells.groupBy(*_SPLIT_FEATURE, "kind").agg(
                summary_stats("scalable").alias("stats")
            )
        )

    @cached_property
    def cells(self) -> DataFrame:
        """All cells with their `kind` and their split's `stats`. A row without features has one null cell."""
        return explode_cells(self.datasets.rows, keep_empty_rows=True).join(
            self.statistics, _SPLIT_FEATURE, "left"
        )

    @cached_property
    def columns(self) -> DataFrame:
        """The one-hot layout: one `slot` per numeric feature and per category in either split, sorted by name."""
        categories = (
            self.datasets.cells.join(
                self.kinds.filter(has_kind(CATEGORICAL)), FEATURE_KEYS
            )
            .groupBy(
                *FEATURE_KEYS,
                "feature",
                _fill_missing_category(F.col("text")).alias("category"),
            )
            .agg(
                F.bool_or(in_split(TRAIN)).alias("in_train"),
                F.bool_or(in_split(TEST)).alias("in_test"),
            )
        )
        numeric_features = self.kinds.filter(has_kind(NUMERIC)).selectExpr(
            *FEATURE_KEYS,
            "feature",
            "string(NULL) AS category",
            "true AS in_train",
            "true AS in_test",
        )
        output_columns = categories.unionByName(numeric_features).withColumn(
            "output_name", F.concat_ws("_", "feature", "category")
        )
        return with_positions(
            output_columns, ["dataset"], ["output_name", "col_no"]
        ).selectExpr(
            "dataset",
            "int(position) AS slot",
            "output_name",
            "col_no",
            "category",
            "in_train",
            "in_test",
            "int(group_size) AS width",
        )

    def sparse_rows(self, handlers: Handlers) -> DataFrame:
        """Encode each row with one slot and entry per feature, in a layout shared by both splits.

        Numeric values are transformed in place. Only one-hot cells are exploded and joined to the layout,
        which can be arbitrarily large.
        """

        def compute_entry(handler: str, cell: Column) -> Column:
            value = handled(handler, cell.getField)
            return F.coalesce(value, F.lit(0.0)) if handler == STANDARDIZE else value

        def to_slot_entry(cell: Column) -> Column:
            categorical_value = compute_entry(handlers.categorical, cell)
            value = F.when(
                cell["kind"] == NUMERIC, compute_entry(handlers.numeric, cell)
            ).otherwise(categorical_value)
            return F.struct(cell["slot"].alias("slot"), value.alias("entry"))

        if handlers.expands:
            slots = build_lookup_table(
                self.columns.select(*FEATURE_KEYS, "category", "slot", "width")
            )
            layout = slots.groupBy(*FEATURE_KEYS, "width").agg(
                F.min("slot").alias("slot")
            )
            features = self.statistics.join(layout, FEATURE_KEYS).withColumn(
                "is_hot", has_kind(CATEGORICAL)
            )
        else:
            features = self.statistics.selectExpr(
                "*", "col_no AS slot", "col_no + 1 AS width", "false AS is_hot"
            )
        plans = (
            features.withColumn("place", F.expr("IF(is_hot, NULL, col_no)"))
            .groupBy("dataset", "split")
            .agg(
                collect_sorted("place", "kind", "stats", "slot").alias("plan"),
                F.expr("collect_list(IF(is_hot, col_no, NULL)) AS hot_features"),
                F.expr("max(width) AS n_slots"),
            )
        )
        parsed = F.transform(
            "plan",
            lambda feature: feature.withField(
                "number", number(F.get("cells", feature["place"]))
            ),
        )
        rows = self.datasets.rows.join(
            build_lookup_table(plans), ["dataset", "split"], "left"
        ).withColumns(
            {
                "n_slots": F.coalesce("n_slots", F.lit(0)),
                "pairs": F.coalesce(F.transform(parsed, to_slot_entry), F.array()),
            }
        )
        rows = _with_onehot_pairs(rows, slots) if handlers.expands else rows
        return rows.selectExpr(
            *ROW_KEYS, "n_slots", "pairs.slot AS slots", "pairs.entry AS entries"
        )

    def model_inputs(
        self, rows: DataFrame, handler_pairs: Sequence[Handlers]
    ) -> DataFrame:
        """Return `rows` once per handler pair (`view`), replacing `cells` with `inputs`, one value per feature.

        A one-hot feature is represented by the hash of its category. The hash is the same in both splits, which
        keeps their columns aligned. Cells are parsed once for all pairs, without being exploded.
        """
        keys = rows.drop("cells").columns
        if not any(handlers.scales or handlers.expands for handlers in handler_pairs):
            numeric_rows = rows.select(
                *keys, F.transform("cells", number).alias("inputs")
            )
            return numeric_rows.withColumn(
                "view", F.explode(F.lit([handlers.name for handlers in handler_pairs]))
            )

        def parse_cell(cell: Column, feature: Column) -> Column:
            return feature.withField("number", number(cell)).withField(
                "code", hash_category(_fill_missing_category(nullify_missing(cell)))
            )

        def build_view(handlers: Handlers) -> Column:
            def encode_cell(cell: Column) -> Column:
                categorical_value = (
                    cell["code"]
                    if handlers.expands
                    else handled(handlers.categorical, cell.getField)
                )
                return F.when(
                    cell["kind"] == NUMERIC, handled(handlers.numeric, cell.getField)
                ).otherwise(categorical_value)

            return F.struct(
                F.lit(handlers.name).alias("view"),
                F.transform("parsed", encode_cell).alias("inputs"),
            )

        plans = self.statistics.groupBy("dataset", "split").agg(
            collect_sorted("col_no", "kind", "stats").alias("plan")
        )
        parsed = F.coalesce(F.zip_with("cells", "plan", parse_cell), F.array())
        rows = rows.join(
            build_lookup_table(plans), ["dataset", "split"], "left"
        ).withColumn("parsed", parsed)
        return rows.select(*keys, F.inline(F.array(*map(build_view, handler_pairs))))


def _with_onehot_pairs(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add the `hot_features` slots to each row's `pairs`. Only the first exploded cell keeps the existing pairs."""
    cells_sql = (
        "transform(hot_features, col_no -> struct(col_no, cells[col_no] AS text))"
    )
    category = _fill_missing_category(nullify_missing(F.col("cell.text"))).alias(
        "category"
    )
    onehot_pairs_sql = "collect_list(nvl2(slot, struct(slot, 1D AS entry), NULL))"
    return (
        rows.selectExpr(*ROW_KEYS, "n_slots", "pairs", f"{cells_sql} AS cells")
        .selectExpr("*", "posexplode_outer(cells) AS (turn, cell)")
        .select(
            *ROW_KEYS,
            "n_slots",
            F.expr("IF(turn > 0, NULL, pairs) AS pairs"),
            "cell.col_no",
            category,
        )
        .join(slots, [*FEATURE_KEYS, "category"], "left")
        .groupBy(*ROW_KEYS, "n_slots")
        .agg(
            F.expr(
                f"sort_array(concat(flatten(collect_list(pairs)), {onehot_pairs_sql})) AS pairs"
            )
        )
    )


def _fill_missing_category(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING_CATEGORY))
