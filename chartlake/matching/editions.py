"""Assign each album a stable ID across reissues, editions, misspelled credits and malformed years.

A variant is a distinct (credit, title, year) as scraped. Variants share a title key if their lead performers resolve
to the same canonical name and their titles match, ignoring case, accents, whitespace, punctuation and edition notes.
Live recordings, volumes and sequels are treated as separate titles.

The same title in different years counts as separate albums (e.g. annual compilations), unless a merge rule applies:

- An edition note marks a reissue, which is merged into the latest original release in or before its year.
- A variant with a malformed year is merged into a release if exactly one matches the year's leading digits.
- Releases with identical chart entries are merged as one album listed under different dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    translate,
    trim,
    when,
    xxhash64,
)

from chartlake.functions.entries import split_entries
from chartlake.functions.folding import normalize_name
from chartlake.functions.text import extract_number
from chartlake.lake import open_store
from chartlake.matching.collaborations import parse_performers
from chartlake.matching.spellings import cluster_spellings
from chartlake.operators.components import with_component
from chartlake.operators.dedup import keep_first
from chartlake.operators.dimensions import get_max_key
from chartlake.operators.joins import lookup_join
from chartlake.operators.ordering import number_rows
from chartlake.operators.reshape import union_batches
from chartlake.plans.gold import select_album_members
from chartlake.runtime import materialize, write_scratch
from chartlake.settings import Settings
from chartlake.sources.tables import ALBUM_KEY, read_table

# Keywords in a title's trailing brackets that indicate another edition of the same recordings.
EDITION_WORDS = "anniversary bonus deluxe edition expanded mono reissue remaster remastered stereo".split()
_EDITION_NOTES = (
    rf"(?<=\S)(?: ?[(\[][^()\[\]]*\b(?:{'|'.join(EDITION_WORDS)})\b[^()\[\]]*[)\]])+\z"
)
_REGISTRY_SCHEMA = (
    "artista string, album string, ano string, release string, work_id bigint"
)
# Two different albums can share a single chart entry by coincidence.
_MIN_SHARED_ENTRIES = 2
# An album's lowest ID in the registry, the served star schema and bronze. IDs are assigned in this priority order.
_ID_COLUMNS = ("work_id", "album_id", "row_id")


def extract_year(text: Column | str) -> Column:
    """Extract the first four-digit year from text such as 'c. 2017' or '1974/75'. Supports full-width digits."""
    normalized_text = translate(text, "０１２３４５６７８９", "0123456789")
    return extract_number(normalized_text, r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])")


def base_title(title: Column | str) -> Column:
    """Normalize a title and strip edition notes and punctuation. Punctuation-only titles keep their punctuation."""
    without_notes = regexp_replace(normalize_name(title), _EDITION_NOTES, "")
    without_punctuation = trim(regexp_replace(without_notes, r"[\p{P} ]+", " "))
    return when(without_punctuation == "", without_notes).otherwise(without_punctuation)


def resolve_editions(
    bronze: DataFrame, served_albums: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each variant with its `release` and its album's `work_id`, canonical names, first year and variant count.

    `registry` is the previous run's output. Registered variants keep their release and ID; if two albums are merged,
    the lower ID is retained. New albums get the next IDs in sequence, starting with served albums.
    """
    variants = materialize(_distinct_variants(bronze, served_albums, registry))
    variant_releases = write_scratch(
        _with_release(materialize(_with_title_key(variants)))
    )
    clustered = materialize(
        with_component(
            variant_releases, "node", _build_same_album_edges(variant_releases, bronze)
        )
    )
    works = materialize(_summarize_works(clustered))
    new_works = number_rows(
        works.filter(isnull("work_id")).drop("work_id"),
        [asc_nulls_last("album_id"), "row_id"],
        "work_id",
        after=get_max_key(registry, "work_id"),
    )
    all_works = (
        works.filter(isnotnull("work_id"))
        .unionByName(new_works)
        .drop("album_id", "row_id")
    )
    served_id = col("album_id").alias("served_album_id")
    members = clustered.select(
        "component", *ALBUM_KEY, served_id, "bronze_rows", "release"
    )
    return lookup_join(members, all_works, ["component"], "inner").drop("component")


def resolve_album_editions(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Resolve all scraped and served albums, and persist the result as the registry for the next run."""
    registry_store = open_store(spark, settings).under("album_identities")
    bronze, served_albums = (
        read_table(spark, data_dir, name) for name in ("bronze_rows", "served_albums")
    )
    resolved = resolve_editions(
        bronze, served_albums, registry_store.read_last_version(_REGISTRY_SCHEMA)
    )
    return registry_store.write(resolved, registry_store.next_version())


def _distinct_variants(
    bronze: DataFrame, served_albums: DataFrame, registry: DataFrame
) -> DataFrame:
    sources = {
        "bronze": bronze.select(*ALBUM_KEY, "row_id"),
        "served": select_album_members(served_albums),
        "registry": registry,
    }
    min_exprs = [F.min(name).alias(name) for name in (*_ID_COLUMNS, "release")]
    return (
        union_batches(sources, "source")
        .groupBy(*ALBUM_KEY)
        .agg(count("row_id").alias("bronze_rows"), *min_exprs)
    )


def _with_title_key(variants: DataFrame) -> DataFrame:
    """Add `standard_artist` and a `title_key` shared by all variants of the same title."""
    with_lead = variants.withColumn("lead", get(parse_performers("artista"), 0))
    canonical_names = cluster_spellings(
        with_lead.select(col("lead").alias("artista"))
    ).drop("spellings")
    with_artist = lookup_join(
        with_lead, canonical_names, {"lead": "artista"}
    ).withColumnRenamed("standard_name", "standard_artist")
    with_base_title = with_artist.withColumn("base_title", base_title("album"))
    # A variant with no performer or no title cannot be matched, so it gets a unique key.
    is_matchable = isnotnull("standard_artist") & (col("base_title") != "")
    key = when(is_matchable, array("standard_artist", "base_title")).otherwise(
        array(*ALBUM_KEY)
    )
    return with_base_title.withColumn("title_key", to_json(key)).drop(
        "lead", "base_title"
    )


def _with_release(variants: DataFrame) -> DataFrame:
    """Add each variant's `release` and a graph `node` ID that combines the title key and release.

    A release is a year, or the raw malformed value if it has no unique matching year. Each variant belongs to exactly
    one release, so it cannot merge two of them. The per-title year array is small, as years span only two centuries.
    """
    year = extract_year("ano")
    is_reissue = normalize_name("album").rlike(_EDITION_NOTES)
    original_years = collect_set(when(~is_reissue, year))
    candidate_years = (
        when(size(original_years) > 0, original_years)
        .otherwise(array(F.min(year)))
        .alias("years")
    )
    with_years = lookup_join(
        variants,
        variants.groupBy("title_key").agg(candidate_years),
        ["title_key"],
        "inner",
    )

    original_year = nvl(
        array_max(F.filter("years", lambda candidate: candidate <= year)),
        array_min("years"),
    )
    year_prefix = regexp_extract(nvl("ano", lit("")), "^[0-9]*", 0)
    matching_years = F.filter(
        "years", lambda candidate: candidate.cast("string").startswith(year_prefix)
    )
    inferred_year = when(size(matching_years) == 1, array_min(matching_years))
    resolved_year = (
        when(isnull(year), inferred_year)
        .when(is_reissue, original_year)
        .otherwise(year)
        .cast("string")
    )
    release = coalesce("release", resolved_year, "ano", lit(""))
    return with_years.withColumns(
        {"release": release, "node": concat("title_key", release)}
    ).drop("years")


def _build_same_album_edges(
    variant_releases: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Build edges between nodes that share a registered `work_id`, or have the same title key and chart entries."""
    entries = array_sort(array_distinct(split_entries("entradas_nas_paradas")))
    entry_hashes = bronze.filter(size(entries) >= _MIN_SHARED_ENTRIES).select(
        *ALBUM_KEY, xxhash64(entries).alias("list")
    )
    node_hashes = lookup_join(
        entry_hashes.distinct(),
        variant_releases.select(*ALBUM_KEY, "title_key", "release", "node"),
        ALBUM_KEY,
        "inner",
    )
    has_year = isnotnull(extract_year("release"))
    min_nodes = (
        node_hashes.filter(has_year)
        .groupBy("title_key", "list")
        .agg(F.min("node").alias("first"))
    )
    # A node with a malformed year may represent several albums, so it gets one edge rather than one per entry list.
    entry_matches = lookup_join(
        node_hashes, min_nodes, ["title_key", "list"], "inner"
    ).groupBy("node", when(has_year, col("list")))
    registered = variant_releases.filter(isnotnull("work_id"))
    registry_matches = lookup_join(
        registered,
        registered.groupBy("work_id").agg(F.min("node").alias("first")),
        ["work_id"],
        "inner",
    )
    return (
        entry_matches.agg(F.min("first").alias("first"))
        .select("node", "first")
        .union(registry_matches.select("node", "first"))
    )


def _summarize_works(variants: DataFrame) -> DataFrame:
    """Aggregate variants to one row per album.

    The canonical title is the shortest, which favors titles without edition notes. Ties go to the most frequent.
    """
    sort_columns = {
        "length": char_length("album"),
        "rarity": -col("bronze_rows"),
        "standard_title": col("album"),
    }
    works = keep_first(
        variants.withColumns(sort_columns),
        ["component"],
        list(sort_columns),
        **{name: F.min(name) for name in _ID_COLUMNS},
        first_year=F.min(extract_year("ano")),
        variants=count("*"),
    )
    return works.select(
        "component",
        *_ID_COLUMNS,
        "standard_artist",
        "standard_title",
        "first_year",
        "variants",
    )
