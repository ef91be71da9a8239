"""Kaplan-Meier (1958) survival analysis of the time to a part's first warranty replacement."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.operators.joins import null_safe_join
from partsflow.operators.market import APPROVED
from partsflow.operators.matching import match
from partsflow.operators.warranty import current_claims


def compute_service_periods(
    fleet: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each VIN's first and last day in any market's fleet, capped at ``end_date``. Gaps are ignored.

    Vehicles that entered service before ``start_date`` are excluded, since they may have unobserved failures.
    """
    return (
        fleet.filter("is_active AND valid_from IS NOT NULL")
        .groupBy("vin")
        .agg(
            F.min("valid_from").alias("service_from"),
            F.max(F.least("valid_to", F.lit(end_date))).alias("service_to"),
        )
        .filter(F.col("service_from").between(start_date, F.col("service_to")))
    )


def compute_part_lifetimes(
    active_rules: DataFrame,
    vehicles: DataFrame,
    service_periods: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Compute ``service_days`` to first failure per vehicle and matching part.

    If ``failed`` is false, the lifetime is right-censored at the end of service.
    """
    # Attach service periods before matching to avoid a join on the much larger set of fitments.
    in_service_vehicles = null_safe_join(vehicles, service_periods, ["vin"])
    subjects = match(
        active_rules, in_service_vehicles, ["part_number"], service_periods.columns
    ).select("part_number", *service_periods.columns)
    failures = (
        null_safe_join(
            current_claims(claims).filter(F.col("claim_status") == APPROVED),
            service_periods,
            ["vin"],
        )
        .filter("claim_date BETWEEN service_from AND service_to")
        .groupBy("part_number", *service_periods.columns)
        .agg(F.min("claim_date").alias("failed_on"))
    )
    return (
        subjects.distinct()
        .join(failures, subjects.columns, "left")
        .selectExpr(
            "part_number",
            "datediff(coalesce(failed_on, service_to), service_from) AS service_days",
            "failed_on IS NOT NULL AS failed",
        )
    )


def compute_survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute the at-risk count, failure count and survival probability per part and failure time.

    Subjects are pre-aggregated by day, so each part's window partition has at most one row per day.
    """
    part_window = Window.partitionBy("part_number")
    conditional_survival = F.expr("1 - failed_count / at_risk_count")
    return (
        lifetimes.groupBy("part_number", "service_days")
        .agg(F.expr("count(*) AS ending"), F.expr("count_if(failed) AS failed_count"))
        .withColumn(
            "at_risk_count",
            F.sum("ending").over(part_window.orderBy(F.desc("service_days"))),
        )
        .filter("failed_count > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(part_window.orderBy("service_days")),
        )
        .select(
            "part_number", "service_days", "at_risk_count", "failed_count", "survival"
        )
    )
