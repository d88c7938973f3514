"""Pivot returns into wide time-by-model sheets for spreadsheets and numeric tools, and unpivot them to long format.

The number of models per sheet is capped, so row width stays bounded regardless of the total model count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.numbers import floor_div
from trackrecord.operators.joins import join_lookup, cross_join_times
from trackrecord.operators.keyed import with_rank
from trackrecord.sources.scratch import materialize

MODELS_PER_SHEET = 100


@dataclass(frozen=True)
class ReturnSheets:
    """``headers`` lists each ``sheet``'s ``models``. ``rows`` holds their ``rets`` per ``ts``, null where missing."""

    headers: DataFrame
    rows: DataFrame

    @classmethod
    def pivot(
        cls, returns_df: DataFrame, sheet_models: int = MODELS_PER_SHEET
    ) -> "ReturnSheets":
        """Split the models, sorted by name, into sheets, each with a row for every timestamp in ``returns_df``."""
        model_index_df = with_rank(
            returns_df.select("model_id").distinct(), [], ["model_id"]
        ).select(
            "model_id",
            floor_div("rank", sheet_models).cast("int").alias("sheet"),
            (F.col("rank") % sheet_models).cast("int").alias("seat"),
        )
        model_index_df = materialize(model_index_df)
        headers_df = model_index_df.groupBy("sheet").agg(
            F.sort_array(F.collect_list("model_id")).alias("models")
        )
        grouped_returns = join_lookup(returns_df, model_index_df, ["model_id"]).groupBy(
            "sheet", "ts"
        )
        cells_df = grouped_returns.agg(
            F.map_from_entries(F.collect_list(F.struct("seat", "ret"))).alias("cells")
        )
        widths_df = headers_df.select("sheet", F.size("models").alias("width"))
        rows_df = cross_join_times(widths_df, returns_df.select("ts").distinct()).join(
            cells_df, ["sheet", "ts"], "left"
        )
        rets = F.transform(
            F.sequence(F.lit(0), F.col("width") - 1),
            lambda index: F.col("cells")[index],
        )
        return cls(headers_df, rows_df.select("sheet", "ts", rets.alias("rets")))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ReturnSheets":
        """Read the sheets that ``write`` saved to ``folder``."""
        return cls(
            spark.read.schema("sheet int, models array<string>").parquet(
                f"{folder}/headers"
            ),
            spark.read.schema("sheet int, ts timestamp, rets array<double>").parquet(
                f"{folder}/rows"
            ),
        )

    def write(self, folder: str) -> None:
        """Write the sheets to a new folder. Headers are written last, so their presence marks a complete export."""
        self.rows.orderBy("sheet", "ts").write.parquet(f"{folder}/rows")
        self.headers.write.parquet(f"{folder}/headers")

    def melt(self) -> DataFrame:
        """Unpivot the sheets into exactly the original ``model_id``, ``ts`` and ``ret`` rows."""
        model_index_df = self.headers.select(
            "sheet", F.posexplode("models").alias("seat", "model_id")
        )
        cells_df = self.rows.select(
            "sheet", "ts", F.posexplode("rets").alias("seat", "ret")
        ).dropna()
        return cells_df.join(model_index_df, ["sheet", "seat"]).select(
            "model_id", "ts", "ret"
        )

    def filled(self) -> DataFrame:
        """Fill missing returns with 0, and add the non-null count ``present`` and the sheet's first and last model."""
        model_ranges_df = self.headers.selectExpr(
            "sheet", "models[0] AS first_model", "element_at(models, -1) AS last_model"
        )
        return self.rows.join(model_ranges_df, "sheet").select(
            "sheet",
            "ts",
            "first_model",
            "last_model",
            F.size(F.array_compact("rets")).alias("present"),
            F.transform("rets", lambda ret: F.coalesce(ret, F.lit(0.0))).alias("rets"),
        )


def export_returns(
    returns_df: DataFrame, folder: str, sheet_models: int = MODELS_PER_SHEET
) -> ReturnSheets:
    """Write ``returns_df`` as sheets to a new folder, and verify the round trip with a checksum."""
    ReturnSheets.pivot(returns_df, sheet_models).write(folder)
    written_sheets = ReturnSheets.read(returns_df.sparkSession, folder)
    if _checksum(written_sheets.melt()) != _checksum(returns_df):
        raise RuntimeError(
            f"The sheets in {folder} do not melt back to the exported returns"
        )
    return written_sheets


def _checksum(returns_df: DataFrame) -> tuple[int, int | None]:
    return tuple(
        returns_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("model_id", "ts", "ret"))
        ).first()
    )
