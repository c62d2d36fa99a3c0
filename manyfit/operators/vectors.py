"""Convert sparse rows (`n_slots`, ascending `slots` and their `entries`) to dense arrays and Spark ML vectors."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def dense_entries() -> Column:
    """Expand a sparse row into a dense array of length `n_slots`, with zeros in the unset slots."""
    zero_padding_sql = "array_repeat(0D, slot - nvl(get(slots, i - 1), -1) - 1)"
    padded_entries_sql = f"flatten(transform(slots, (slot, i) -> concat({zero_padding_sql}, array(entries[i]))))"
    return F.expr(
        f"concat({padded_entries_sql}, array_repeat(0D, n_slots - nvl(array_max(slots), -1) - 1))"
    )


def as_ml_vectors(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Replace `n_slots`, `slots` and `entries` with a Spark ML `features` vector. Null entries become NaN."""
    rows = rows.withColumn(
        "entries", F.expr("transform(entries, entry -> coalesce(entry, double('NaN')))")
    )
    # No built-in function creates a sparse vector, so round-trip its storage struct through JSON to stay in the JVM.
    vector_struct = F.expr(
        "struct(struct(0Y AS type, n_slots AS size, slots AS indices, entries AS values) AS vector)"
    )
    sparse_vector = F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
    features = array_to_vector(dense_entries()) if dense else sparse_vector
    return rows.withColumn("features", features).drop("n_slots", "slots", "entries")
