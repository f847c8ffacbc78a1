"""Apply corrections, backfills and withdrawals to archived rows, keyed by station and time.

A *revisable* archive stores each row's revision ID and timestamp, and keeps withdrawals as
tombstone rows. This makes stale, late-arriving revisions detectable, so the result does not depend
on the order in which revisions arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, zeroifnull

from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import get_latest_rows
from seriesprep.weather import STATION

OBSERVATION_KEYS = (STATION, "obs_time")
_VERSION = ("revised_at", "revision_id")


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision per observation key, dropping revisions with a null key column."""
    valid_df = revisions_df.dropna(subset=OBSERVATION_KEYS).fillna(
        False, subset="withdrawn"
    )
    return latest_versions(valid_df)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per key; revisions take precedence over unrevised rows."""
    return get_latest_rows(rows, OBSERVATION_KEYS, _VERSION)


def init_revisable_archive(observations_df: DataFrame) -> DataFrame:
    """Initialize a revisable archive from observations, marking every row as unrevised."""
    return observations_df.withColumns(
        {
            "revision_id": lit(None).cast("long"),
            "revised_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
    )


def get_active_rows(archive: DataFrame) -> DataFrame:
    """Return the rows of a revisable archive that have not been withdrawn."""
    return archive.where(~col("withdrawn")).drop("revised_at", "withdrawn")


def get_pending_revisions(
    latest_revisions_df: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the revisions whose key has no revision in the archive, or only an older one."""
    version = struct(*_VERSION)
    stored_version = col("_stored")
    applied_df = archive.dropna(subset="revision_id").select(
        *OBSERVATION_KEYS, version.alias("_stored")
    )
    is_newer = stored_version.isNull() | (version > stored_version)
    return (
        latest_revisions_df.join(applied_df, list(OBSERVATION_KEYS), "left")
        .where(is_newer)
        .drop("_stored")
    )


def revise(archive: DataFrame, latest_revisions_df: DataFrame) -> DataFrame:
    """Upsert revisions into a revisable archive, replacing all existing rows with the same key."""
    unchanged_df = Lookup.of(
        latest_revisions_df.select(*OBSERVATION_KEYS), OBSERVATION_KEYS
    ).attach(archive, "anti")
    return unchanged_df.unionByName(latest_revisions_df, allowMissingColumns=True)


def count_changes(archive: DataFrame, latest_revisions_df: DataFrame) -> DataFrame:
    """Count the active rows that ``revise`` would insert, update and delete.

    If a key has duplicate rows, a correction updates one of them and deletes the rest.
    """
    revised_keys = Lookup.of(
        latest_revisions_df.select(*OBSERVATION_KEYS), OBSERVATION_KEYS
    )
    stored_counts_df = (
        revised_keys.attach(get_active_rows(archive), "semi")
        .groupBy(*OBSERVATION_KEYS)
        .count()
    )
    n_stored = zeroifnull("count")
    is_upsert = ~col("withdrawn")
    n_updated = count_if(is_upsert & (n_stored > 0))
    return latest_revisions_df.join(
        stored_counts_df, list(OBSERVATION_KEYS), "left"
    ).agg(
        count_if(is_upsert & (n_stored == 0)).alias("n_inserted"),
        n_updated.alias("n_updated"),
        (zeroifnull(F.sum(n_stored)) - n_updated).alias("n_deleted"),
    )
