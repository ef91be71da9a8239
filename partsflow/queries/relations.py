"""Part relationship queries: supersession, fitment similarity and shared platforms."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import matching, part_relations
from partsflow.plans.sizing import get_rules_for_year
from partsflow.queries import AS_OF, YEAR
from partsflow.sources.inputs import Sources


def resolve_supersessions(spark: SparkSession, folder: str) -> DataFrame:
    """Map each superseded part number to its current successor."""
    return part_relations.resolve_supersessions(
        Sources.in_folder(spark, folder).supersessions, AS_OF
    )


def superseded_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly sales to each part's current successor."""
    successors = resolve_supersessions(spark, folder)
    return part_relations.superseded_demand(
        Sources.in_folder(spark, folder).sales, successors
    )


def shared_part_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group BR codes into platforms based on shared parts."""
    return part_relations.shared_part_groups(
        get_rules_for_year(Sources.in_folder(spark, folder), YEAR)
    )


def similar_fitment_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of parts that fit nearly the same set of vehicles."""
    sources = Sources.in_folder(spark, folder)
    fitments = matching.match(
        get_rules_for_year(sources, YEAR), sources.vehicles, ["part_number"]
    )
    return part_relations.similar_fitment_parts(fitments)
