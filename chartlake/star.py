"""The star schema as five DataFrames, independent of their source."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from chartlake.functions.entries import chart_of, has_peak, peak_of
from chartlake.functions.naming import GOLD_TABLES
from chartlake.functions.text import parse_four_digit_year
from chartlake.operators.dedup import keep_first
from chartlake.runtime import create_small_table
from chartlake.sources.layers import GOLD_SCHEMAS, get_latest_gold_keys, read_gold
from chartlake.sources.site import CHART_LIST_LAYOUT
from chartlake.sources.snapshots import SnapshotStore
from chartlake.sources.tables import read_table


@dataclass(frozen=True)
class Star:
    """The fact and dimension tables. Primary keys are unique, but foreign keys may be null or orphaned."""

    artists: DataFrame
    albums: DataFrame
    entries: DataFrame
    charts: DataFrame
    facts: DataFrame

    @classmethod
    def served(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load the serving tables that a previous run published for dashboards."""
        return cls(
            artists=read_table(spark, data_dir, "served_artists"),
            albums=read_table(spark, data_dir, "served_albums"),
            entries=read_table(spark, data_dir, "served_entries"),
            charts=read_table(spark, data_dir, "served_charts").toDF(
                "chart_id", *CHART_LIST_LAYOUT.fields
            ),
            facts=read_table(spark, data_dir, "served_facts"),
        )

    @classmethod
    def stored(cls, store: SnapshotStore, keys: Mapping[str, str]) -> "Star":
        """Load the snapshots in `keys`, which maps table names to snapshot keys."""
        return cls(*[read_gold(store, keys, table) for table in GOLD_TABLES])

    @classmethod
    def newest(cls, store: SnapshotStore) -> "Star":
        """Load the latest published version that has all five tables."""
        return cls.stored(store, get_latest_gold_keys(store))

    @classmethod
    def empty(cls, spark: SparkSession) -> "Star":
        return cls(
            *[
                create_small_table(spark, [], GOLD_SCHEMAS[table])
                for table in GOLD_TABLES
            ]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables keyed by their published names."""
        return dict(
            zip(
                GOLD_TABLES,
                (self.artists, self.albums, self.entries, self.charts, self.facts),
            )
        )

    def create_views(self) -> None:
        """Register each table as a temporary view for `spark.sql`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def album_entries(self) -> DataFrame:
        """Left join the facts to their dimensions. Unmatched facts are kept with null dimension columns."""
        albums = self.albums.drop("artista").join(self.artists, "artista_id", "left")
        return self.facts.join(self.entries, "parada_id", "left").join(
            albums, "album_id", "left"
        )

    def placings(self) -> DataFrame:
        """Count `placings` per album, `chart` and `peak`, and add the album's artist and `release_year`.

        A placing is a fact whose album and entry exist and whose entry has a chart and a peak. Each token is
        parsed once, in the entry dimension. Facts are aggregated before the album join, so albums with many
        facts don't skew it.
        """
        token_col = "entrada_parada"
        entries = self.entries.filter(has_peak(token_col))
        peaks = entries.select(
            "parada_id",
            chart_of(token_col).alias("chart"),
            peak_of(token_col).alias("peak"),
        )
        grouped = self.facts.join(peaks, "parada_id").groupBy(
            "album_id", "chart", "peak"
        )
        albums = self.albums.select(
            "album_id",
            "artista_id",
            parse_four_digit_year("ano_lancamento").alias("release_year"),
        )
        return grouped.agg(count("*").alias("placings")).join(albums, "album_id")

    def album_charts(self) -> DataFrame:
        """Aggregate `placings`, `number_ones` and `best_peak` for each album and chart it appeared on."""
        return (
            self.placings()
            .groupBy("album_id", "artista_id", "release_year", "chart")
            .agg(
                F.sum("placings").alias("placings"),
                F.sum(when(col("peak") == 1, col("placings")).otherwise(0)).alias(
                    "number_ones"
                ),
                F.min("peak").alias("best_peak"),
            )
        )

    def catalog(self) -> DataFrame:
        """Deduplicate the catalogue by `chart` name, keeping the row with the lowest id."""
        return keep_first(
            self.charts.withColumnRenamed("name", "chart"), ["chart"], ["chart_id"]
        )
