"""Primary key enforcement for files that are loaded atomically and in order.

Whether a file conflicts depends on which earlier files were accepted, since a rejected file claims
no ids. Only duplicate ids can cause a conflict, so a single aggregation filters out all others.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyhouse.operators.iteration import resolve_earliest_rows, solve_iteratively
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.operators.sizing import stage_for_join_planning, prefilter_by_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage

_FILE_NO_SCHEMA = "file_no bigint"


def find_duplicate_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ids duplicated among incoming and existing rows, and where they occur."""
    all_ids = incoming.select("id", "file_no").unionByName(
        prefilter_by_keys(existing.select("id"), incoming, ["id"]),
        allowMissingColumns=True,
    )
    return find_duplicate_keys(
        all_ids,
        ["id"],
        expr("bool_or(file_no IS NULL) AS is_stored"),
        expr("min(file_no) AS first_file_no"),
        expr("max(file_no) AS last_file_no"),
    )


def find_conflicting_files(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``file_no`` and ``reason`` for files that violate the key when loaded in order."""
    duplicate_ids = stage_for_join_planning(
        find_duplicate_ids(incoming, existing).select("id", "is_stored")
    )
    id_counts = incoming.groupBy("file_no", "id").agg(count("*").alias("times"))
    claims = stage(
        lookup_join(
            id_counts,
            duplicate_ids,
            ["id"],
            "inner",
            spread_by=["file_no"],
            key_source=incoming,
        )
    )
    reason = expr("""
        coalesce('id ' || min(id) FILTER (WHERE is_stored) || ' is stored already',
                 'id ' || min(id) || ' comes twice') AS reason""")
    invalid_files = (
        claims.where("is_stored OR times > 1").groupBy("file_no").agg(reason)
    )
    pending_claims = _exclude_files(claims, invalid_files).select("file_no", "id")
    rejected_dfs = solve_iteratively(
        pending_claims, _accept_first_claimants, _accept_in_order, _FILE_NO_SCHEMA
    )
    conflict_reason = lit("an earlier file has loaded one of its ids")
    return invalid_files.union(
        reduce(DataFrame.union, rejected_dfs).withColumn("reason", conflict_reason)
    )


def _accept_first_claimants(claims: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
    """Accept files that are first to claim all their ids, and reject files that conflict with them.

    Returns the rejected files and the unresolved claims.
    """
    rejected_early, _ = resolve_earliest_rows(
        claims, "file_no", _accept_in_order, _FILE_NO_SCHEMA
    )
    claims = _exclude_files(claims, rejected_early)
    first_claims = claims.groupBy("id").agg(F.min("file_no").alias("first"))
    joined = stage(
        lookup_join(claims, first_claims, ["id"], "inner", spread_by=["file_no"])
    )
    accepted = (
        joined.groupBy("file_no")
        .agg(F.min("first").alias("first"))
        .where("file_no = first")
    )
    later_claims = joined.where("file_no > first")
    rejected = lookup_join(
        later_claims,
        accepted.select("first"),
        ["first"],
        "left_semi",
        spread_by=["file_no", "id"],
    )
    rejected = stage(rejected.select("file_no").distinct())
    unresolved = _exclude_files(claims, rejected.union(accepted.select("file_no")))
    return rejected_early.union(rejected), unresolved


def _accept_in_order(claims: pd.DataFrame) -> pd.DataFrame:
    accepted_ids, rejected_files = set(), []
    for file_no, ids in claims.groupby("file_no", sort=True)["id"]:
        if accepted_ids.isdisjoint(ids):
            accepted_ids.update(ids)
        else:
            rejected_files.append(file_no)
    return pd.DataFrame({"file_no": rejected_files}, dtype="int64")


def _exclude_files(claims: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(
        claims, files.select("file_no"), ["file_no"], "left_anti", spread_by=["id"]
    )
