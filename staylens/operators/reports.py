"""The three booking reports, built from prepared bookings.

Each report is one partial/final hash aggregation followed by a sort of the
aggregated rows only; the group keys are few (years x months, room types), so
the sort never sees booking-level data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import percentage, round_half_up

# Report names, as their folders and the long form call them.
CANCELLATIONS = "reservas_cancelacion"
WAITING = "dias_espera"
DAILY_RATE = "tarifa_diaria"

CANCELLATIONS_COLUMNS = ["anio", "mes", "reservas", "cancelaciones", "porcentaje_cancelaciones"]
WAITING_COLUMNS = [
    "tipo_habitacion",
    "promedio_dias_espera",
    "total_huespedes",
    "minimo_huespedes",
    "maximo_huespedes",
]
DAILY_RATE_COLUMNS = ["tipo_habitacion", "anio", "promedio_tarifa_diaria"]


def group_count(c: str) -> Column:
    """Number of non-NULL values of `c`, repeats included."""
    return F.count(F.col(c))


def group_sum(c: str) -> Column:
    """Sum of `c` ignoring NULLs; NULL when every value is NULL."""
    return F.sum(F.col(c))


def group_mean(c: str, places: int = 2) -> Column:
    """Mean of the non-NULL values of `c`, rounded half up."""
    return round_half_up(F.avg(F.col(c)), places)


def group_min_max(c: str, suffix: str) -> list[Column]:
    """Smallest and largest non-NULL value of `c`, named minimo_<suffix> and maximo_<suffix>."""
    return [F.min(F.col(c)).alias(f"minimo_{suffix}"), F.max(F.col(c)).alias(f"maximo_{suffix}")]


def year_month_order(month_order: str = "text") -> list[Column]:
    """Year ascending (NULL first), then month number descending, compared as text or as a number."""
    if month_order not in ("text", "calendar"):
        raise ValueError("month_order must be 'text' or 'calendar'")
    month_key = F.col("mes_num").cast("string") if month_order == "text" else F.col("mes_num")
    return [F.col("anio").asc_nulls_first(), month_key.desc()]


def wait_order() -> list[Column]:
    """Mean wait descending (NULL last), ties by room type ascending."""
    return [F.col("promedio_dias_espera").desc_nulls_last(), F.col("tipo_habitacion").asc_nulls_first()]


def year_rate_order() -> list[Column]:
    """Year ascending (NULL first), mean rate descending (NaN first), ties by room type."""
    return [
        F.col("anio").asc_nulls_first(),
        F.col("promedio_tarifa_diaria").desc_nulls_last(),
        F.col("tipo_habitacion").asc_nulls_first(),
    ]


def _cancellations_grouped(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy(
        F.col("arrival_date_year").alias("anio"),
        F.col("arrival_date_month_esp").alias("mes"),
        F.col("arrival_date_month_num").alias("mes_num"),
    ).agg(
        group_count("index").alias("reservas"),
        group_sum("is_canceled").cast("bigint").alias("cancelaciones"),
        percentage(F.sum("is_canceled"), F.count("index")).alias("porcentaje_cancelaciones"),
    )


def cancellations_by_month(prepared: DataFrame, month_order: str = "text") -> DataFrame:
    """Bookings, cancellations and cancellation percentage per arrival year and Spanish month.

    Rows are ordered by year ascending (NULL first) and then by month number
    descending. ``month_order="text"`` compares the month number as text
    (9, 8, ..., 2, 12, 11, 10, 1, 0), the long-standing order of this report;
    ``"calendar"`` compares it as a number (12 down to 1, then 0).
    """
    order = year_month_order(month_order)
    return _cancellations_grouped(prepared).orderBy(*order).drop("mes_num")


def wait_and_guests_by_room(prepared: DataFrame) -> DataFrame:
    """Mean waiting-list days and mean, min and max guests per reserved room type.

    Cancelled bookings count. Ordered by mean wait descending (NULL last), ties
    by room type ascending.
    """
    return (
        prepared.groupBy(F.col("reserved_room_type").alias("tipo_habitacion"))
        .agg(
            group_mean("days_in_waiting_list").alias("promedio_dias_espera"),
            group_mean("total_huespedes").alias("total_huespedes"),
            *group_min_max("total_huespedes", "huespedes"),
        )
        .orderBy(*wait_order())
    )


def filter_valid_stays(df: DataFrame) -> DataFrame:
    """Bookings that count as stays: not cancelled and with a non-negative daily rate.

    A NULL flag or rate drops the row; NaN compares above every number, so a
    NaN rate stays. The predicate reaches the Parquet scan as pushed filters.
    """
    return df.where((F.col("is_canceled") == 0) & (F.col("adr") >= 0))


def daily_rate_by_room_year(prepared: DataFrame) -> DataFrame:
    """Mean daily rate of valid stays per reserved room type and arrival year.

    Ordered by year ascending (NULL first), then mean rate descending (NaN
    first), ties by room type ascending.
    """
    return (
        filter_valid_stays(prepared)
        .groupBy(
            F.col("reserved_room_type").alias("tipo_habitacion"),
            F.col("arrival_date_year").alias("anio"),
        )
        .agg(group_mean("adr").alias("promedio_tarifa_diaria"))
        .orderBy(*year_rate_order())
    )


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First `k` rows of `df` in `order`, numbered from 1 (a top-k, then a rank of k rows)."""
    from pyspark.sql.window import Window

    head = df.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_top_k(prepared: DataFrame, k: int = 2) -> DataFrame:
    """The first `k` rows of each report in its own order, as (report, position, keys).

    All three reports come from one aggregation over grouping sets (one scan
    of the bookings), checkpointed (a few hundred rows); each report is then
    cut to its top k from that.
    """
    from staylens.plans.publish import report_rows
    from staylens.sources.tables import checkpoint_dir

    checkpoint_dir(prepared.sparkSession)
    rows = report_rows(prepared).checkpoint(eager=True)
    canc = _top(rows.where(F.col("report") == CANCELLATIONS), year_month_order(), k)
    wait = _top(rows.where(F.col("report") == WAITING), wait_order(), k)
    rate = _top(rows.where(F.col("report") == DAILY_RATE), year_rate_order(), k)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    return (
        canc.select(F.lit(CANCELLATIONS).alias("report"), "position", "anio", "mes", null_s.alias("tipo_habitacion"))
        .unionByName(
            wait.select(
                F.lit(WAITING).alias("report"), "position", null_i.alias("anio"), null_s.alias("mes"), "tipo_habitacion"
            )
        )
        .unionByName(
            rate.select(F.lit(DAILY_RATE).alias("report"), "position", "anio", null_s.alias("mes"), "tipo_habitacion")
        )
    )


def _long(report: str, df: DataFrame, metrics: list[str]) -> DataFrame:
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    keys = [
        F.lit(report).alias("report"),
        (F.col("anio") if "anio" in df.columns else null_i).alias("anio"),
        (F.col("mes") if "mes" in df.columns else null_s).alias("mes"),
        (F.col("tipo_habitacion") if "tipo_habitacion" in df.columns else null_s).alias("tipo_habitacion"),
    ]
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["report", "anio", "mes", "tipo_habitacion"], metrics, "metric", "value"
    )


def reports_long(cancellations: DataFrame, waiting: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """Stack the three reports as (report, anio, mes, tipo_habitacion, metric, value)."""
    return (
        _long(CANCELLATIONS, cancellations, CANCELLATIONS_COLUMNS[2:])
        .unionByName(_long(WAITING, waiting, WAITING_COLUMNS[1:]))
        .unionByName(_long(DAILY_RATE, daily_rate, DAILY_RATE_COLUMNS[2:]))
    )


def cancellations_by_hotel(prepared: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation percentage per hotel and arrival year.

    The hotel name is taken as it stands (a trailing blank makes another
    group); counts and percentage follow the monthly report. Ordered by hotel
    and year, NULLs first.
    """
    return (
        prepared.groupBy(F.col("hotel"), F.col("arrival_date_year").alias("anio"))
        .agg(
            group_count("index").alias("reservas"),
            group_sum("is_canceled").cast("bigint").alias("cancelaciones"),
            percentage(F.sum("is_canceled"), F.count("index")).alias("porcentaje_cancelaciones"),
        )
        .orderBy(F.col("hotel").asc_nulls_first(), F.col("anio").asc_nulls_first())
    )


def room_assignment_changes(prepared: DataFrame) -> DataFrame:
    """How often the assigned room differs from the reserved one, per reserved room type and year.

    Only bookings with both room types known count; the codes are compared
    exactly as stored. Ordered by year and room type, NULLs first.
    """
    known = prepared.where(F.col("reserved_room_type").isNotNull() & F.col("assigned_room_type").isNotNull())
    changed = (F.col("assigned_room_type") != F.col("reserved_room_type")).cast("int")
    return (
        known.groupBy(F.col("reserved_room_type").alias("tipo_habitacion"), F.col("arrival_date_year").alias("anio"))
        .agg(
            F.count(F.lit(1)).alias("reservas"),
            F.sum(changed).cast("bigint").alias("cambios"),
            percentage(F.sum(changed), F.count(F.lit(1))).alias("porcentaje_cambios"),
        )
        .orderBy(F.col("anio").asc_nulls_first(), F.col("tipo_habitacion").asc_nulls_first())
    )
