"""Cross-table checks and gold aggregates over the newest exports.

Vehicles come from the newest full vehicles export, crashes from the newest
full crashes export, each read through its header and cleaned as the silver
reader cleans text. Every public function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievework.functions.text import (
    clean_text,
    coerce_integer,
    month_start,
    normalize_time,
    parse_crash_date,
    spelling_key,
    time_hour,
)
from sievework.operators.joins import latest_version, record_diff, skew_safe_left_lookup
from sievework.operators.presets import VEHICLES
from sievework.operators.contract import apply_contract
from sievework.operators.validation import accepted_files, lines_of
from sievework.plans.silver import quality_latest, typed_file, typed_latest
from sievework.sources.landing import Landing, resolve_latest

CRASH_COLUMNS = (
    "COLLISION_ID",
    "CRASH_DATE",
    "CRASH_TIME",
    "BOROUGH",
    "ZIP_CODE",
    "LATITUDE",
    "LONGITUDE",
    "ON_STREET_NAME",
    "CROSS_STREET_NAME",
    "NUMBER_OF_PERSONS_INJURED",
    "NUMBER_OF_PERSONS_KILLED",
    "CONTRIBUTING_FACTOR_VEHICLE_1",
    "VEHICLE_TYPE_CODE_1",
)


def cleaned_file(landing: Landing, file_id: int, keep_position: bool = True) -> DataFrame:
    """A file's lines with every field null-token mapped and trimmed."""
    raw = landing.file_frame(file_id, keep_position=keep_position)
    pos = ["file_id", "line_no"] if keep_position else []
    return raw.select(*pos, *[clean_text(F.col(f"`{c}`")).alias(c) for c in raw.columns if c not in pos])


def crash_versions(landing: Landing, file_id: int, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per collision id of a crashes file: its highest-numbered line.

    Lines with a NULL or empty id are ignored. ``columns`` limits the fields
    carried (and so read from the scan) besides the id and line number.
    """
    lines = cleaned_file(landing, file_id).where(F.col("COLLISION_ID") != "")
    if columns is not None:
        lines = lines.select("file_id", "line_no", "COLLISION_ID", *columns)
    return latest_version(lines, "COLLISION_ID", ["line_no"])


def latest_crashes(landing: Landing, columns: tuple[str, ...] | None = None) -> DataFrame:
    return crash_versions(landing, resolve_latest(landing, "crashes", "full").file_id, columns)


def crash_lookup(landing: Landing) -> DataFrame:
    """Collision id to crash date and district, from the newest crashes export."""
    needed = ("CRASH_DATE", "BOROUGH", "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED")
    return latest_crashes(landing, needed).select(
        F.col("COLLISION_ID").alias("collision_id"),
        parse_crash_date("CRASH_DATE").alias("crash_date"),
        F.col("BOROUGH").alias("borough"),
        coerce_integer("NUMBER_OF_PERSONS_INJURED").alias("persons_injured"),
        coerce_integer("NUMBER_OF_PERSONS_KILLED").alias("persons_killed"),
    )


def enrich_clean_vehicles(landing: Landing) -> DataFrame:
    """Clean silver vehicle rows with their crash's date and district.

    The join is skew-safe: a collision id or make holding a large share of
    the rows is joined by broadcast of its single crash row.
    """
    clean = quality_latest(landing).clean.drop("run_date")
    crashes = crash_lookup(landing).select("collision_id", "crash_date", "borough")
    out = skew_safe_left_lookup(clean, crashes, "collision_id")
    return out.select(*VEHICLES.targets, "crash_date", "borough")


def vehicle_crash_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean vehicle rows of the newest run, with crash date and district."""
    return enrich_clean_vehicles(Landing.load(spark, tables_dir))


def yearly_vehicle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per crash year and vehicle type."""
    e = enrich_clean_vehicles(Landing.load(spark, tables_dir))
    return e.groupBy(F.year("crash_date").alias("crash_year"), "vehicle_type").agg(F.count(F.lit(1)).alias("vehicles"))


def _monthly_makes(landing: Landing) -> DataFrame:
    e = enrich_clean_vehicles(landing).where(F.col("crash_date").isNotNull())
    counts = e.groupBy(month_start("crash_date").alias("month"), F.upper("vehicle_make").alias("make")).agg(
        F.count(F.lit(1)).alias("vehicles")
    )
    month_total = F.sum("vehicles").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("vehicles") / month_total)


def make_trends_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crash month, vehicles by make and each make's share of the month."""
    return _monthly_makes(Landing.load(spark, tables_dir))


def make_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each make's rank within its month and its rank in the month before."""
    m = _monthly_makes(Landing.load(spark, tables_dir)).where(F.col("make").isNotNull())
    order = Window.partitionBy("month").orderBy(F.col("vehicles").desc(), F.col("make").asc())
    ranked = m.select("month", "make", F.row_number().over(order).cast("int").alias("rank"))
    prev = ranked.select(
        F.add_months("month", 1).alias("month"), "make", F.col("rank").alias("previous_rank")
    )
    return ranked.join(prev, ["month", "make"], "left").select("month", "make", "rank", "previous_rank")


def top_makes_per_district(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The five makes with most vehicles in crashes of each district."""
    e = enrich_clean_vehicles(Landing.load(spark, tables_dir))
    make = F.upper("vehicle_make")
    counts = (
        e.where(F.col("borough").isNotNull() & make.isNotNull() & (make != ""))
        .groupBy("borough", make.alias("make"))
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    order = Window.partitionBy("borough").orderBy(F.col("vehicles").desc(), F.col("make").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("borough", "rank", "make", "vehicles")
    )


def vehicle_age_at_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per age at the crash (crash year minus model year)."""
    e = enrich_clean_vehicles(Landing.load(spark, tables_dir))
    age = (F.year("crash_date") - F.col("vehicle_year")).cast("bigint")
    return (
        e.where(F.col("crash_date").isNotNull() & F.col("vehicle_year").isNotNull())
        .groupBy(age.alias("age"))
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )


def injury_rate_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle type, crashes it was in and how many injured or killed someone.

    Vehicles are reduced to distinct (type, collision id) pairs before the
    join, so a collision id with many vehicles is one row per type.
    """
    landing = Landing.load(spark, tables_dir)
    pairs = (
        quality_latest(landing)
        .clean.select(F.upper("vehicle_type").alias("vehicle_type"), "collision_id")
        .where(F.col("collision_id").isNotNull())
        .distinct()
    )
    hurt = F.coalesce("persons_injured", F.lit(0)).cast("decimal(19,0)") + F.coalesce("persons_killed", F.lit(0))
    crashes = crash_lookup(landing).select("collision_id", (hurt >= 1).alias("injury"))
    return (
        pairs.join(crashes, "collision_id")
        .groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("collisions"), F.count_if("injury").alias("injury_collisions"))
        .withColumn("injury_rate", F.col("injury_collisions") / F.col("collisions"))
    )


def _latest_vehicle_lines(landing: Landing) -> DataFrame:
    return cleaned_file(landing, resolve_latest(landing, "vehicles", "full").file_id, keep_position=False)


def driver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of vehicles by driver sex and licence status."""
    lines = _latest_vehicle_lines(Landing.load(spark, tables_dir))

    def norm(c: str) -> F.Column:
        u = F.upper(c)
        return F.when(u != "", u)

    counts = lines.groupBy(norm("DRIVER_SEX").alias("driver_sex"), norm("DRIVER_LICENSE_STATUS").alias("license_status")).agg(
        F.count(F.lit(1)).alias("vehicles")
    )
    total = lines.count()
    return counts.withColumn("share", F.col("vehicles") / F.lit(total) if total else F.lit(None).cast("double"))


def contributing_factor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributing factors cited, as primary factor and in either column."""
    lines = _latest_vehicle_lines(Landing.load(spark, tables_dir))
    cited = F.array(
        F.struct(F.lower("CONTRIBUTING_FACTOR_1").alias("factor"), F.lit(1).alias("primary")),
        F.struct(F.lower("CONTRIBUTING_FACTOR_2").alias("factor"), F.lit(0).alias("primary")),
    )
    return (
        lines.select(F.inline(cited))
        .where(F.col("factor").isNotNull() & (F.col("factor") != ""))
        .groupBy("factor")
        .agg(F.count(F.lit(1)).alias("mentions"), F.sum("primary").cast("bigint").alias("as_primary"))
    )


def exact_sum(number: Column) -> Column:
    """The sum of whole numbers as a decimal, which extreme values cannot overflow."""
    return F.sum(number.cast("decimal(19,0)"))


def occupants_by_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, lines with a count, total and average occupants per vehicle type."""
    lines = _latest_vehicle_lines(Landing.load(spark, tables_dir))
    occ = coerce_integer("VEHICLE_OCCUPANTS")
    return (
        lines.groupBy(F.upper("VEHICLE_TYPE").alias("vehicle_type"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count(occ).alias("counted_lines"), exact_sum(occ).alias("total"))
        .select(
            "vehicle_type",
            "lines",
            "counted_lines",
            F.coalesce("total", F.lit(0)).try_cast("bigint").alias("total_occupants"),
            F.when(F.col("counted_lines") > 0, F.col("total").cast("double") / F.col("counted_lines")).alias("avg_occupants"),
        )
    )


IMPACT_POINTS = (
    ("center_front_end", "center front end"),
    ("left_front_bumper", "left front bumper"),
    ("right_front_bumper", "right front bumper"),
    ("center_back_end", "center back end"),
)


def impact_point_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle type against the main points of impact, one count column each."""
    lines = _latest_vehicle_lines(Landing.load(spark, tables_dir))
    poi = F.lower("POINT_OF_IMPACT")
    known = F.coalesce(poi.isin(*[p for _, p in IMPACT_POINTS]), F.lit(False))
    aggs = [F.count_if(F.coalesce(poi == p, F.lit(False))).alias(name) for name, p in IMPACT_POINTS]
    return lines.groupBy(F.upper("VEHICLE_TYPE").alias("vehicle_type")).agg(
        *aggs, F.count_if(~known).alias("other_impact")
    )


def rejection_rates_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, quarantined and discarded rows and quarantine rate per make."""
    tagged = quality_latest(Landing.load(spark, tables_dir)).tagged
    return (
        tagged.groupBy(F.upper("vehicle_make").alias("make"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("route") == "quarantine").alias("quarantined"),
            F.count_if(F.col("route") == "discard").alias("discarded"),
        )
        .withColumn("quarantine_rate", F.col("quarantined") / F.col("rows"))
    )


def make_spelling_variants_frame(landing: Landing) -> DataFrame:
    """Raw make spellings grouped by their letters-and-digits upper-case key."""
    lines = _latest_vehicle_lines(landing).select(F.col("VEHICLE_MAKE").alias("value"))
    keyed = lines.where(F.col("value").isNotNull()).withColumn("key", spelling_key("value")).where(F.col("key") != "")
    per_value = keyed.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("key").agg(
        F.array_sort(F.collect_list("value")).alias("variants"), F.sum("n").cast("bigint").alias("lines")
    )


def make_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make spellings that differ only in case, punctuation or spacing."""
    return make_spelling_variants_frame(Landing.load(spark, tables_dir))


def _crashes_by_day(landing: Landing) -> DataFrame:
    c = latest_crashes(landing, ("CRASH_DATE", "CRASH_TIME", "BOROUGH", "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED"))
    return c.select(
        F.upper("BOROUGH").alias("borough"),
        parse_crash_date("CRASH_DATE").alias("crash_date"),
        "CRASH_TIME",
        coerce_integer("NUMBER_OF_PERSONS_INJURED").alias("injured"),
        coerce_integer("NUMBER_OF_PERSONS_KILLED").alias("killed"),
    )


def district_injury_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, persons injured and killed per district and month."""
    c = _crashes_by_day(Landing.load(spark, tables_dir)).where(F.col("crash_date").isNotNull())
    return c.groupBy("borough", month_start("crash_date").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(exact_sum(F.col("injured")), F.lit(0)).try_cast("bigint").alias("persons_injured"),
        F.coalesce(exact_sum(F.col("killed")), F.lit(0)).try_cast("bigint").alias("persons_killed"),
    )


def crash_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes by hour of day of the normalised crash time."""
    c = _crashes_by_day(Landing.load(spark, tables_dir))
    hour = time_hour(normalize_time("CRASH_TIME"))
    return c.where(hour.isNotNull()).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("crashes"))


def rolling_7day_crash_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crashes per district with the trailing seven-day total."""
    c = _crashes_by_day(Landing.load(spark, tables_dir)).where(F.col("crash_date").isNotNull())
    daily = c.groupBy("borough", "crash_date").agg(F.count(F.lit(1)).alias("crashes"))
    day_no = F.unix_date("crash_date")
    week = Window.partitionBy("borough").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("crashes_7d", F.sum("crashes").over(week))


def _vehicle_collision_ids(landing: Landing) -> DataFrame:
    return _latest_vehicle_lines(landing).select(F.col("COLLISION_ID").alias("collision_id")).where(
        F.col("collision_id").isNotNull() & (F.col("collision_id") != "")
    )


def _crash_collision_ids(landing: Landing) -> DataFrame:
    info = resolve_latest(landing, "crashes", "full")
    ids = cleaned_file(landing, info.file_id, keep_position=False).select(F.col("COLLISION_ID").alias("collision_id"))
    return ids.where(F.col("collision_id").isNotNull() & (F.col("collision_id") != "")).distinct()


def orphan_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle collision ids that no line of the newest crashes export carries.

    Vehicle lines are counted per id before the anti-join, so a hot id is
    one row by then.
    """
    landing = Landing.load(spark, tables_dir)
    per_id = _vehicle_collision_ids(landing).groupBy("collision_id").agg(F.count(F.lit(1)).alias("vehicle_lines"))
    return per_id.join(_crash_collision_ids(landing), "collision_id", "left_anti")


def childless_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crash collision ids that no vehicle line of the newest vehicles export carries."""
    landing = Landing.load(spark, tables_dir)
    return _crash_collision_ids(landing).join(_vehicle_collision_ids(landing).distinct(), "collision_id", "left_anti")


def vehicles_per_collision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crashes involve 0, 1, 2, ... distinct vehicles."""
    landing = Landing.load(spark, tables_dir)
    typed = typed_latest(landing).select("collision_id", "unique_id")
    per_crash = (
        typed.where(F.col("unique_id").isNotNull() & F.col("collision_id").isNotNull() & (F.col("collision_id") != ""))
        .distinct()
        .groupBy("collision_id")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    crashes = _crash_collision_ids(landing).join(per_crash, "collision_id", "left")
    return crashes.groupBy(F.coalesce("v", F.lit(0)).cast("bigint").alias("vehicles")).agg(
        F.count(F.lit(1)).alias("collisions")
    )


def unique_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """unique_ids on two or more lines of the newest export, with their versions."""
    typed = typed_latest(Landing.load(spark, tables_dir)).where(F.col("unique_id").isNotNull())
    per_version = typed.groupBy(*VEHICLES.targets).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("unique_id")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("lines") >= 2)
    )


def conflicting_id_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sharing a UNIQUE_ID with another line of their file but differing in content."""
    landing = Landing.load(spark, tables_dir)
    lines = landing.lines("vehicles")
    content = [c for c in landing.data_columns("vehicles") if c != "UNIQUE_ID"]
    keyed = lines.select("file_id", "line_no", clean_text("UNIQUE_ID").alias("unique_id_text"), *content).where(
        F.col("unique_id_text").isNotNull()
    )
    versions = (
        keyed.groupBy("file_id", "unique_id_text", *content)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id", "unique_id_text")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )
    return keyed.select("file_id", "line_no", "unique_id_text").join(versions, ["file_id", "unique_id_text"]).select(
        "file_id", "line_no", "unique_id_text", "versions"
    )


def daily_full_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-file records (before the newest full export) that export lacks."""
    landing = Landing.load(spark, tables_dir)
    fulls = accepted_files(landing, VEHICLES, ("full",))
    if not fulls:
        raise FileNotFoundError("No accepted CSV found in vehicles/full")
    newest = fulls[-1]
    dailies = [f for f in accepted_files(landing, VEHICLES, ("daily",)) if f.modified_at < newest.modified_at]
    full_ids = typed_file(landing, VEHICLES, newest.file_id).select("unique_id").where(F.col("unique_id").isNotNull()).distinct()
    daily = apply_contract(lines_of(landing, "vehicles", [f.file_id for f in dailies]), VEHICLES, keep=("file_id",), map_tokens=True)
    per_id = daily.where(F.col("unique_id").isNotNull()).groupBy("file_id", "unique_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_id.join(full_ids, "unique_id", "left_anti").select("file_id", "unique_id", "lines")


def _vehicle_versions(landing: Landing, file_id: int) -> DataFrame:
    typed = typed_file(landing, VEHICLES, file_id, keep_position=True).drop("file_id")
    return latest_version(typed, "unique_id", ["line_no"]).drop("line_no")


def snapshot_diff(spark: SparkSession, tables_dir: str, old_file: int | None = None, new_file: int | None = None) -> DataFrame:
    """Record-by-record comparison of two full vehicle exports by unique_id."""
    landing = Landing.load(spark, tables_dir)
    if old_file is None or new_file is None:
        fulls = accepted_files(landing, VEHICLES, ("full",))
        if len(fulls) < 2:
            raise FileNotFoundError("Two accepted exports are needed in vehicles/full")
        old_file, new_file = fulls[-2].file_id, fulls[-1].file_id
    cols = ["collision_id", "vehicle_type", "vehicle_make", "vehicle_year"]
    return record_diff(_vehicle_versions(landing, old_file), _vehicle_versions(landing, new_file), "unique_id", cols)


def crash_snapshot_diff(spark: SparkSession, tables_dir: str, old_file: int | None = None, new_file: int | None = None) -> DataFrame:
    """Comparison of two crash exports by collision id."""
    landing = Landing.load(spark, tables_dir)
    if old_file is None or new_file is None:
        fulls = (
            landing.folder_files("crashes", "full")
            .where(F.col("file_name").endswith(".csv"))
            .orderBy("modified_at", "file_name")
            .collect()
        )
        if len(fulls) < 2:
            raise FileNotFoundError("Two exports are needed in crashes/full")
        old_file, new_file = fulls[-2].file_id, fulls[-1].file_id
    old = crash_versions(landing, old_file).drop("file_id", "line_no")
    new = crash_versions(landing, new_file).drop("file_id", "line_no")
    diff = record_diff(old, new, "COLLISION_ID", list(CRASH_COLUMNS[1:]))
    return diff.withColumnRenamed("COLLISION_ID", "collision_id")
