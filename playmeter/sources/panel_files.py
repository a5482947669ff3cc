"""Read and write the manually maintained JSON lists of titles to track ('watchlist') or evaluate ('candidates')."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.functions.strict_json import is_present, strict_cast, with_parsed_json

WATCHLIST = "watchlist"
CANDIDATES = "candidates"
TITLES_PER_FILE = 1000

# Parse the two required fields as variants to distinguish mistyped values from missing ones.
_BODY_SCHEMA = """struct<titres: array<struct<
    steam_appid: variant, unified_name: variant, developer: string, genre: string,
    _nom_steam: string, _desactive: boolean, _initial: boolean, _hors_panel: boolean>>>"""


def parse_panel_files(files: DataFrame, kind: str) -> DataFrame:
    """Parse each file of the given kind into an ``entries`` array, which is null if parsing fails."""
    parsed = with_parsed_json(
        files.filter(F.col("kind") == kind), "body", _BODY_SCHEMA, "parsed"
    )
    return parsed.select("file_id", F.col("parsed.titres").alias("entries"))


def explode_file_entries(files: DataFrame, kind: str) -> DataFrame:
    """Explode parseable files of the given kind into one row per entry, valid or not, with its ``position``."""
    appid = F.col("entry.steam_appid")
    name = F.col("entry.unified_name")
    entries = parse_panel_files(files, kind).select(
        "file_id", F.posexplode("entries").alias("position", "entry")
    )
    return entries.select(
        "file_id",
        "position",
        strict_cast(appid, "bigint").alias("steam_appid"),
        strict_cast(name, "string").alias("unified_name"),
        is_present(appid).alias("has_appid"),
        is_present(name).alias("has_name"),
        "entry.developer",
        "entry.genre",
        F.col("entry._nom_steam").alias("steam_name"),
        F.coalesce("entry._desactive", F.lit(False)).alias("switched_off"),
        F.coalesce("entry._initial", F.lit(False)).alias("founding"),
        F.coalesce("entry._hors_panel", F.lit(False)).alias("barred"),
    )


def read_panel_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the JSON files under ``path`` into the ``panel_files`` schema, using each file's path as its ID."""
    raw_files = spark.read.text(path, wholetext=True)
    return raw_files.select("_metadata.file_path", F.lit(kind), "value").toDF(
        "file_id", "kind", "body"
    )


def write_watchlist(titles: DataFrame, title_count: int, path: str) -> None:
    """Write titles to a new folder as watchlist files of about ``TITLES_PER_FILE`` entries each."""
    file_number = F.pmod(F.xxhash64("steam_appid"), title_count // TITLES_PER_FILE + 1)
    entry = F.struct(
        "steam_appid",
        "unified_name",
        "developer",
        "genre",
        F.col("steam_name").alias("_nom_steam"),
    )
    body = F.struct(
        F.lit("Titles admitted to the panel.").alias("_commentaire"),
        F.sort_array(F.collect_list(entry)).alias("titres"),
    )
    files = titles.groupBy(file_number).agg(F.to_json(body).alias("body"))
    files.select("body").write.option("maxRecordsPerFile", 1).text(path)
