"""Artist-level datasets. Albums can be heavily skewed towards one artist, so they are aggregated before joining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    struct,
)

from chartlake.functions.text import decade_of, parse_four_digit_year
from chartlake.operators.histograms import value_at, with_cumulative
from chartlake.operators.ordering import rank_rows
from chartlake.star import Star

DECADES = range(1950, 2030, 10)


def rank_artists(star: Star) -> DataFrame:
    """Rank all artists by number ones and then by placings, including artists that never charted."""
    album_counts = star.albums.groupBy("artista_id").agg(F.count("*").alias("albums"))
    stats = (
        star.album_charts()
        .groupBy("artista_id")
        .agg(
            F.sum("placings").alias("placings"),
            count_distinct("chart").alias("charts"),
            F.sum("number_ones").alias("number_ones"),
            F.min("best_peak").alias("best_peak"),
        )
    )
    count_cols = ["albums", "placings", "charts", "number_ones"]
    artists = (
        star.artists.join(album_counts, "artista_id", "left")
        .join(stats, "artista_id", "left")
        .fillna(0, count_cols)
    )
    ranked = rank_rows(
        artists, ["number_ones", "placings"], "artista_id", "artist_rank"
    )
    return ranked.select(*artists.columns, "artist_rank")


def pivot_albums_by_decade(star: Star) -> DataFrame:
    """Pivot each artist's album counts by decade. Out-of-range and unparseable years count as `other_years`."""
    decade = col("decade")
    conditions = {f"d{start}": decade == start for start in DECADES}
    conditions["other_years"] = decade.isNull() | ~decade.isin(*DECADES)
    albums = star.albums.withColumn(
        "decade", decade_of(parse_four_digit_year("ano_lancamento"))
    )
    counts = albums.groupBy("artista_id").agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    return star.artists.join(counts, "artista_id", "left").fillna(0, list(conditions))


def compute_career_stats(star: Star) -> DataFrame:
    """Compute each artist's career span, longest streak and longest gap. Windows run over distinct years, not albums."""
    years = (
        star.albums.select(
            "artista_id", parse_four_digit_year("ano_lancamento").alias("year")
        )
        .dropna()
        .distinct()
    )
    artist_window = Window.partitionBy("artista_id").orderBy("year")
    streak_cols = {
        "streak": col("year") - row_number().over(artist_window),
        "pause": coalesce(col("year") - lag("year").over(artist_window) - 1, lit(0)),
    }
    streaks = (
        years.withColumns(streak_cols)
        .groupBy("artista_id", "streak")
        .agg(
            F.min("year").alias("start"),
            F.count("*").cast("int").alias("years"),
            F.max("pause").alias("pause"),
        )
    )
    return streaks.groupBy("artista_id").agg(
        F.min("start").alias("first_year"),
        F.max(col("start") + col("years") - 1).alias("last_year"),
        F.sum("years").cast("int").alias("active_years"),
        F.max("years").alias("longest_streak"),
        F.min(struct(-col("years"), "start"))["start"].alias("streak_start"),
        F.max("pause").alias("longest_pause"),
    )


def compute_artist_concentration(star: Star) -> DataFrame:
    """Compute the median, top-ten share and Gini coefficient of placings per artist for each release year.

    All three are computed exactly from a histogram of per-artist counts. With n placings there are fewer than
    sqrt(2n) distinct counts, so there is no need to collect a year's artists or compare them pairwise.
    """
    placings = star.placings().dropna(subset=["artista_id", "release_year"])
    artist_totals = placings.groupBy("release_year", "artista_id").agg(
        F.sum("placings").alias("count")
    )
    histogram = artist_totals.groupBy("release_year", "count").agg(
        F.count("*").alias("artists")
    )
    count, artists, below, total = map(col, ("count", "artists", "below", "total"))
    above = total - below - artists
    total_placings = F.sum(count * artists)
    middle_values = [
        value_at(round_fn((total + 1) / 2), "count") for round_fn in (floor, ceil)
    ]
    artists_in_top_ten = greatest(least(artists, 10 - above), lit(0))
    # Each count is added once for every artist with a lower count and subtracted once for every artist with a higher one.
    pairwise_diff_sum = F.sum((count * artists).cast("double") * (below - above))
    return (
        with_cumulative(histogram, ["release_year"], "count", "artists")
        .groupBy("release_year")
        .agg(
            F.sum(artists).alias("artists"),
            total_placings.alias("placings"),
            ((middle_values[0] + middle_values[1]) / 2).alias("median_placings"),
            (F.sum(count * artists_in_top_ten) / total_placings).alias("top10_share"),
            (pairwise_diff_sum / F.sum(artists) / total_placings).alias("gini"),
        )
    )


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all served artists by chart performance. Ties share a rank."""
    return rank_artists(Star.served(spark, data_dir))


def artist_decade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each served artist's albums, with one column per decade."""
    return pivot_albums_by_decade(Star.served(spark, data_dir))


def artist_career_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's career span, longest streak of consecutive release years and longest gap."""
    return compute_career_stats(Star.served(spark, data_dir))


def artist_concentration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each release year's placings are among the top artists."""
    return compute_artist_concentration(Star.served(spark, data_dir))
