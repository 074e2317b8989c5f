"""Ingestion reports: dry-run load outcomes and previously quarantined files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.functions.times import utc_date
from waybill.operators.frames import aggregate, project, union_all
from waybill.plans.validation import with_validation_errors
from waybill.tables import SOURCE_PATH

_LOAD_DATE = f"{utc_date('meta_insert_tmst')} AS load_date"


def count_load_outcomes(files: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Count landing files by load outcome, per stream and date partition.

    A file is ignored (unknown stream), skipped (already loaded), loaded to raw or quarantined.
    """
    validated = project(
        with_validation_errors(files),
        "event_type",
        "dt",
        "file_path",
        n_faults="array_size(faults)",
    )
    loaded = project(loaded_paths.distinct(), "*", is_loaded="true")
    return aggregate(
        validated.join(loaded, ["event_type", "file_path"], "left"),
        ["event_type", "dt"],
        n_files="count(*)",
        n_ignored="count_if(n_faults IS NULL)",
        n_skipped="count(is_loaded)",
        n_raw="count_if(is_loaded IS NULL AND n_faults = 0)",
        n_quarantined="count_if(is_loaded IS NULL AND n_faults > 0)",
    )


def count_rejections_by_reason(quarantine: DataFrame, raw: DataFrame) -> DataFrame:
    """Count rejections and their share of daily files per stream, load date and first error line."""
    daily_keys = ["event_type", "load_date"]
    rejection_counts = aggregate(
        quarantine,
        [
            "event_type",
            _LOAD_DATE,
            "substring_index(error_message, '\\n', 1) AS reason",
        ],
        n_rejections="count(*)",
        n_events="count(DISTINCT event_id)",
    )
    outcomes = union_all(
        project(df, "event_type", _LOAD_DATE, accepted=accepted)
        for df, accepted in ((raw, "true"), (quarantine, "false"))
    )
    daily_totals = aggregate(
        outcomes, daily_keys, n_accepted="count_if(accepted)", n_files="count(*)"
    )
    joined = rejection_counts.join(daily_totals, daily_keys)
    return project(joined, "* EXCEPT (n_files)", reject_share="n_rejections / n_files")


def find_unresolved_rejections(quarantine: DataFrame, raw: DataFrame) -> DataFrame:
    """Find events with no valid delivery loaded at or after their last rejection.

    `older_offset_id` identifies the earlier version that is still in use, if any.
    """
    event_keys = ["event_type", "event_id"]
    rejected = aggregate(
        quarantine,
        event_keys,
        n_rejections="count(*)",
        first_rejected_at="min(meta_insert_tmst)",
        last_rejected_at="max(meta_insert_tmst)",
        last_file_path=f"max_by({SOURCE_PATH}, struct(meta_insert_tmst, quarantine_id))",
    )
    accepted = aggregate(
        raw,
        event_keys,
        loaded_at="max(meta_insert_tmst)",
        older_offset_id="max(offset_id)",
    )
    joined = rejected.join(accepted, event_keys, "left")
    return joined.filter("loaded_at IS NULL OR loaded_at < last_rejected_at").drop(
        "loaded_at"
    )
