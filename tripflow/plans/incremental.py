"""Gold brought up to date from the raw files that changed, without reading the others' trips.

For every raw file the lakehouse keeps sums per route, hour and era, and a mark
(size and modification time) of the version that they were taken from. A refresh
sums up new and changed files only, drops what withdrawn files had, looks up the
present zone names, and replaces the four Gold tables together. The sums of a
file are bounded by zones x zones x 48 rows, however many trips it has.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import scaled_units
from tripflow.operators.enrich import enrich_zones
from tripflow.operators.rules import standardise, valid_trips
from tripflow.plans import gold as G
from tripflow.plans.bronze import bronze_frame
from tripflow.settings import DEFAULT, Settings
from tripflow.sources.fs import file_marks
from tripflow.sources.layers import Lakehouse
from tripflow.sources.raw import glob_regex, read_raw_files

#: Table that lists the raw files behind Gold, and folder of their sums.
FILES, SUMS = "gold_files", "gold_sums"
FILES_SCHEMA = "file_name string, mark string, run string"


def sums_by_file(bronze: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid trips of each source file, summed up by location ids, hour and era."""
    sums = []
    for column, scale in G.CUBE_MEASURES:
        units = scaled_units(F.col(column), scale)
        sums += [F.sum(units).alias(f"{column}__sum"), F.count(units).alias(f"{column}__n")]
    keys = ("_source_file", "pickup_location_id", "dropoff_location_id", "pickup_hour", "congestion_era")
    return standardise(valid_trips(bronze), settings.fee_start).groupBy(*keys).agg(F.count("*").alias("trips"), *sums)


def cube_of_sums(sums: DataFrame, zones: DataFrame) -> DataFrame:
    """The Gold cube of these sums, with the names that `zones` has now."""
    measures = [f"{column}__{part}" for column, _ in G.CUBE_MEASURES for part in ("sum", "n")]
    named, sets = enrich_zones(sums, zones), [list(keys) for keys in G.CUBE_SETS.values()]
    return named.groupingSets(sets, *G.CUBE_KEYS).agg(F.grouping_id().alias("_set"), *(F.sum(c).alias(c) for c in ("trips", *measures)))


def refresh_gold(lake: Lakehouse, raw_dir: str, zones: DataFrame, settings: Settings = DEFAULT) -> dict[str, list[str]]:
    """Bring stored Gold up to date with the monthly files in raw_dir.

    Returns the names of the files that were read, kept as they were, and
    withdrawn. Gold that wasn't made by this function has no sums yet, so all
    files are read once. If the run fails, all four tables stay as they were.
    """
    spark = lake.spark
    pattern = F.col("file_name").rlike(glob_regex(settings.raw_pattern))
    present = spark.createDataFrame(list(file_marks(spark, raw_dir).items()), "file_name string, mark string").where(pattern)
    # names and marks only: as many rows as there are files
    marks = {r.file_name: f"{r.mark} {settings.fee_start}" for r in present.collect()}
    known = {r.file_name: (r.mark, r.run) for r in lake.read(FILES).collect()} if lake.exists(FILES) else {}
    changed = sorted(name for name, mark in marks.items() if known.get(name, ("", ""))[0] != mark)
    run = uuid.uuid4().hex[:12]
    if changed:
        sums = sums_by_file(bronze_frame(read_raw_files(spark, raw_dir, changed)), settings)
        lake.append(f"{SUMS}/{run}", sums)
    files = [(name, mark, run if name in changed else known[name][1]) for name, mark in marks.items()]
    if not files:
        raise FileNotFoundError(f"no raw file matches {settings.raw_pattern!r}")

    runs: dict[str, list[str]] = {}
    for name, _, made in files:
        runs.setdefault(made, []).append(name)
    current = reduce(DataFrame.unionByName, (lake.read(f"{SUMS}/{made}").where(F.col("_source_file").isin(names)) for made, names in runs.items()))
    lake.append(f"{SUMS}/{run}-cube", cube_of_sums(current, zones))
    tables = G.gold_frames_from_cube(lake.read(f"{SUMS}/{run}-cube"), settings)
    lake.overwrite_together({lake.gold_table(name): table for name, table in tables.items()} | {FILES: spark.createDataFrame(files, FILES_SCHEMA)})
    return {"read": changed, "kept": sorted(marks.keys() - set(changed)), "withdrawn": sorted(known.keys() - marks.keys())}
