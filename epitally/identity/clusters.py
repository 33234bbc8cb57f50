"""Deterministic identity resolution: cluster incidents that share a person id, or a full name and birth date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    when,
)

from epitally.operators.components import connected_components
from epitally.operators.joins import lookup_join
from epitally.operators.people import has_complete_key, summarize_people
from epitally.plans.caseload import Caseload
from epitally.schemas import PERSON_KEY


def linked_incidents(registry: DataFrame) -> DataFrame:
    """Return `incident_id` and `cluster_id` for each incident that is connected to one with a lower id.

    Incidents that share a match key are linked to the one with the lowest id rather than pairwise,
    so the number of edges stays linear in the number of rows.
    """
    id_key = col("person_id").cast("string")
    # The length prefix keeps the boundary between first and last name unambiguous, whatever characters they contain.
    name_key = when(
        has_complete_key(), concat_ws(" ", length("first_name"), *PERSON_KEY)
    )
    keys = (
        registry.select("incident_id", explode(array(id_key, name_key)).alias("tie"))
        .dropna()
        .distinct()
    )
    min_ids = (
        keys.groupBy("tie")
        .agg(F.min("incident_id").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
    )
    edges = lookup_join(keys, min_ids, ["tie"], "inner").select("incident_id", "hub")
    return connected_components(edges).toDF("incident_id", "cluster_id")


def identity_clusters(registry: DataFrame) -> DataFrame:
    """Return every incident with its cluster's id (the lowest incident id) and incident count."""
    linked = linked_incidents(registry)
    cluster_sizes = linked.groupBy("cluster_id").agg(
        (count("*") + 1).alias("n_incidents")
    )
    clustered = _with_cluster_id(registry.select("incident_id").distinct(), linked)
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).fillna(
        {"n_incidents": 1}
    )


def linked_people(caseload: Caseload) -> DataFrame:
    """Return `Caseload.people()` with each cluster treated as one person. Screening records keep their usual key."""
    clustered = _with_cluster_id(
        caseload.incident_tally(), linked_incidents(caseload.registry)
    )
    records = caseload.records(clustered.withColumn("incident_id", col("cluster_id")))
    screening_key = {
        name: when(isnull("incident_id"), col(name)) for name in PERSON_KEY
    }
    return summarize_people(
        records.withColumns(screening_key), ["incident_id", *caseload.person_key]
    )


def _with_cluster_id(df: DataFrame, linked: DataFrame) -> DataFrame:
    return lookup_join(df, linked, ["incident_id"]).withColumn(
        "cluster_id", coalesce("cluster_id", "incident_id")
    )
