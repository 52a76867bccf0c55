"""What cleaning changed, cell by cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.operators.clean import clean_rows
from tallyclean.operators.render import rendered_columns
from tallyclean.schema import TEXT_COLUMNS

NUMBERS = ["sales", "quantity", "discount", "profit"]
# A plain number without a digit other than 0 after the fourth decimal: a cast keeps it exactly.
_PLAIN = r"^-?[0-9]+(\.[0-9]{0,4}0*)?\z"


def _changed(name: str) -> Column:
    """Whether the raw cell is not null and differs from its clean one: a number in its value or
    in being written plainly, anything else in any character."""
    raw = F.col(f"_raw.{name}")
    if name in NUMBERS:
        same = F.when(raw.rlike(_PLAIN), raw.cast("decimal(38,4)") == F.col(name)).otherwise(F.lit(False))
        return raw.isNotNull() & ~same
    return raw.isNotNull() & ~raw.eqNullSafe(rendered_columns()[name])


def change_log(raw: DataFrame) -> DataFrame:
    """Every cell that cleaning repairs, in all rows that pass its tests: (row_id, column_name,
    raw_value, clean_value), both as text. Equal changes of one row_id are listed once.

    Rows are compared with their own repaired values in one pass; only changed cells are
    shuffled, copies among them once per map task.
    """
    rows = clean_rows(raw.withColumn("_raw", F.struct(*TEXT_COLUMNS)), keep=("_raw",))
    text = rendered_columns()
    cells = [
        F.when(_changed(c), F.struct(F.lit(c).alias("column_name"), F.col(f"_raw.{c}").alias("raw_value"), text[c].alias("clean_value")))
        for c in TEXT_COLUMNS
    ]
    return rows.select("row_id", F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("row_id", "cell.*").distinct()
