"""Named jobs over a folder of booking tables: ``job(spark, tables_dir) -> DataFrame``.

`tables_dir` holds ``reservations.parquet``, ``reservation_lines.parquet`` and
``reservation_changes.parquet``. Jobs that write files put them in a new
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``)
unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, duplicates, profiling, reports
from staylens.sources.tables import checkpoint_dir, read_table, work_dir

RESERVATIONS = "reservations"
LINES = "reservation_lines"
CHANGES = "reservation_changes"


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESERVATIONS)


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_bookings(_bookings(spark, tables_dir))


# Preparation steps, each over the raw bookings.


def cast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index with children, agent and company truncated to INT."""
    df = _bookings(spark, tables_dir).select("index", "children", "agent", "company")
    return cleaning.cast_integers(df)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index with reservation_status_date parsed from dd-MM-yy into a DATE."""
    df = _bookings(spark, tables_dir).select("index", "reservation_status_date")
    return cleaning.parse_dates(df)


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index with reservation_status_date rewritten as dd/MM/yyyy text."""
    df = _bookings(spark, tables_dir).select("index", "reservation_status_date")
    return cleaning.format_dates(df)


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index, country and children with NULLs replaced by 'No Ubicado' and 0.0."""
    df = _bookings(spark, tables_dir).select("index", "country", "children")
    return cleaning.fill_nulls(df)


def total_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index and total_huespedes = adults + children (cast and filled) + babies."""
    df = _bookings(spark, tables_dir).select("index", "adults", "children", "babies")
    df = df.transform(lambda d: cleaning.cast_integers(d, ["children"])).transform(
        lambda d: cleaning.fill_nulls(d, {"children": 0})
    )
    return cleaning.total_guests(df).select("index", "total_huespedes")


def month_name_es(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index, arrival_date_month and its Spanish name ('0' if unrecognised)."""
    from staylens.functions.months import month_name_es as es

    df = _bookings(spark, tables_dir).select("index", "arrival_date_month")
    return df.withColumn("arrival_date_month_esp", es("arrival_date_month"))


def month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """index, arrival_date_month and its calendar number (0 if unrecognised)."""
    from staylens.functions.months import month_number as num

    df = _bookings(spark, tables_dir).select("index", "arrival_date_month")
    return df.withColumn("arrival_date_month_num", num("arrival_date_month"))


def prepare_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking cleaned and enriched (see cleaning.prepare_bookings)."""
    return _prepared(spark, tables_dir)


def filter_valid_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings that count as stays: not cancelled, rate >= 0 (NaN stays)."""
    return reports.filter_valid_stays(_bookings(spark, tables_dir))


def residual_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL shares after casts, date rewrite and imputation, exposing failed conversions."""
    return profiling.null_ratios(cleaning.clean_bookings(_bookings(spark, tables_dir)))


# Reports.


def cancellations_by_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellation report, months in calendar order."""
    return reports.cancellations_by_month(_prepared(spark, tables_dir), month_order="calendar")


def cancellations_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and cancellation percentage per hotel and arrival year."""
    return reports.cancellations_by_hotel(_prepared(spark, tables_dir))


def room_assignment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings assigned another room than reserved, per room type and year."""
    return reports.room_assignment_changes(_prepared(spark, tables_dir))


def lead_time_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and quartiles of lead time and the share of cancellations, per market segment and channel."""
    from staylens.operators import segments

    return segments.lead_time_by_segment(_bookings(spark, tables_dir))


def adr_outliers_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose daily rate is out of line for their reserved room type and arrival year."""
    from staylens.operators import segments

    return segments.adr_outliers_by_room(_bookings(spark, tables_dir))


def predict_cancellations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The probability of cancellation of every booking of the latest arrival year, learnt from earlier years.

    Saves the model as `<output>/model`, from which `score_cancellations` can
    score later bookings, and its quality on the scored year as `<output>/quality`.
    """
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from staylens.operators import cancellation_model as model

    out = (output_dir or work_dir(spark, "predict_cancellations")).rstrip("/")
    earlier, latest = model.split_by_year(_bookings(spark, tables_dir))
    model.fit_cancellations(earlier).write().overwrite().save(f"{out}/model")
    scored = model.score_cancellations(PipelineModel.load(f"{out}/model"), latest)
    share = earlier.where("is_canceled IN (0, 1)").agg(F.avg("is_canceled")).first()[0]
    model.prediction_quality(scored, 0.5 if share is None else share).write.mode("overwrite").parquet(f"{out}/quality")
    return scored


def unify_spellings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The raw bookings with every text value in its commonest spelling, so that reports don't split a group.

    Writes `<output>/replaced`, the replaced spellings with their row counts, and `<output>/bookings`.
    """
    from staylens.operators import spellings

    out = (output_dir or work_dir(spark, "unify_spellings")).rstrip("/")
    bookings = _bookings(spark, tables_dir)
    spellings.replaced_spellings(bookings).write.mode("overwrite").parquet(f"{out}/replaced")
    unified = spellings.replace_spellings(bookings, spark.read.parquet(f"{out}/replaced"))
    unified.write.mode("overwrite").parquet(f"{out}/bookings")
    return spark.read.parquet(f"{out}/bookings")


def column_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values moved against the same month a year earlier, to notice a changed source."""
    from staylens.operators import drift

    return drift.column_drift_by_month(_bookings(spark, tables_dir))


def report_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two rows of each report."""
    return reports.report_top_k(_prepared(spark, tables_dir), k=2)


# Profiles of the raw bookings.


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw bookings."""
    return profiling.table_shape(_bookings(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max per column of the raw bookings."""
    return profiling.summary_stats(_bookings(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and nullability of each raw column."""
    return profiling.schema_report(_bookings(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per raw column."""
    return profiling.null_counts(_bookings(spark, tables_dir))


def null_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share of each raw column that has a NULL."""
    return profiling.null_ratios(_bookings(spark, tables_dir))


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw bookings projected onto their INT and DOUBLE columns."""
    return profiling.numeric_columns(_bookings(spark, tables_dir))


def numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long list of usable INT and DOUBLE values of the raw bookings."""
    return profiling.numeric_values(_bookings(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The `n` raw bookings with the smallest keys (a top-k, NULL keys last)."""
    return profiling.preview_rows(_bookings(spark, tables_dir), n)


# Duplicates.


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole rows of the raw bookings."""
    return duplicates.distinct_rows(_bookings(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking keys, NULL as one."""
    return duplicates.distinct_keys(_bookings(spark, tables_dir))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beside distinct keys and distinct rows."""
    return duplicates.duplicate_audit(_bookings(spark, tables_dir))


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on more than one row, with their row and distinct-row counts."""
    return duplicates.duplicate_key_groups(_bookings(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct booking row."""
    return duplicates.dedupe_exact_rows(_bookings(spark, tables_dir))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct booking keys."""
    return duplicates.distinct_keys_approx(_bookings(spark, tables_dir))


def distinct_rows_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct whole rows."""
    return duplicates.distinct_rows_approx(_bookings(spark, tables_dir))


# Box plots.


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts per numeric raw column."""
    from staylens.operators import boxplot

    return boxplot.box_stats(_bookings(spark, tables_dir))


def box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics with sketch quartiles, for tables too large for exact ones."""
    from staylens.operators import boxplot

    return boxplot.box_stats_approx(_bookings(spark, tables_dir))


def outlier_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values beyond their column's box-plot fences, with the booking key."""
    from staylens.operators import boxplot

    return boxplot.outlier_values(_bookings(spark, tables_dir))


def duckdb_sql(name: str) -> str:
    """DuckDB SQL stating what job `name` returns, over views named after the tables.

    Tests run it against the same Parquet tables and compare with the job.
    """
    from importlib import resources

    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_sql_names() -> list[str]:
    """Names of the jobs whose result DuckDB SQL states."""
    from importlib import resources

    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


# The change feed.


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGES)


def dedupe_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change event once, however often it was delivered."""
    from staylens.operators import changes

    return changes.dedupe_change_events(_changes(spark, tables_dir))


def compact_reservation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current-state row per booking key with valid changes."""
    from staylens.operators import changes

    return changes.compact_changes(_changes(spark, tables_dir))


def orphan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events naming a booking that the bookings table lacks."""
    from staylens.operators import changes

    return changes.orphan_changes(_bookings(spark, tables_dir), _changes(spark, tables_dir))


def change_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries, unknown operations, orphans, late and tied events of the feed."""
    from staylens.operators import changes

    return changes.change_feed_audit(_bookings(spark, tables_dir), _changes(spark, tables_dir))


def apply_reservation_changes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the bookings and write the merged bookings table.

    Writes `<output>/bookings` (the merged table, Parquet) and
    `<output>/orphan_changes` (changes for unknown bookings), then returns the
    merged table as written.
    """
    from staylens.plans.current import merge_changes

    out = output_dir or work_dir(spark, "apply_reservation_changes")
    return merge_changes(spark, _bookings(spark, tables_dir), _changes(spark, tables_dir), out)


def reservation_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dated versions of every booking's status, written as the Parquet table `<output>/reservation_history`."""
    from staylens.operators import history

    path = f"{(output_dir or work_dir(spark, 'reservation_history')).rstrip('/')}/reservation_history"
    history.reservation_history(_changes(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cancellations_by_month_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellation report over the bookings after the change feed."""
    from staylens.operators import changes

    merged = changes.apply_changes(_bookings(spark, tables_dir), _changes(spark, tables_dir))
    return reports.cancellations_by_month(cleaning.prepare_bookings(merged))


def daily_rate_by_room_year_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-rate report over the bookings after the change feed."""
    from staylens.operators import changes

    merged = changes.apply_changes(_bookings(spark, tables_dir), _changes(spark, tables_dir))
    return reports.daily_rate_by_room_year(cleaning.prepare_bookings(merged))


# Extract files.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


# Publishing.


def profile_raw_reservations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile the raw bookings; write every profile table; return the main ones in long form."""
    from staylens.plans.profile import profile_long, profile_table, write_profile

    out = output_dir or work_dir(spark, "profile_raw_reservations")
    written = write_profile(spark, profile_table(_bookings(spark, tables_dir)), out)
    return profile_long(written)
