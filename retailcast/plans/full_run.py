"""Run the chain-level pipeline end to end, and resume it after an interruption."""

import dataclasses
import itertools
import logging
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.plans.chain_history import ChainHistory
from retailcast.plans.chain_stages import STAGES
from retailcast.settings import ChainSettings
from retailcast.sources import files
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.tables import read_raw_reports, reports_path

log = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised by a stage check to abort the run without marking that stage complete."""


def _begin_attempt(out: OutputFolder, input_path: str, settings: ChainSettings) -> int:
    """Record a new attempt and return its number.

    Raises FileExistsError if the directory holds a run with a different input path or settings.
    """
    record = {"input_path": input_path, "settings": dataclasses.asdict(settings)}
    for attempt_no in itertools.count(1):
        record_path = out.path(f"_progress/attempt_{attempt_no}.json")
        previous_record = files.read_json(out.spark, record_path)
        if previous_record is None:
            files.write_json(out.spark, record_path, record)
            return attempt_no
        if (previous_value := previous_record["input_path"]) != input_path:
            raise FileExistsError(
                f"{out.root} holds a run on another input: {previous_value}"
            )
        if (previous_value := previous_record.get("settings")) != record["settings"]:
            raise FileExistsError(
                f"{out.root} holds a run with other settings: {previous_value}"
            )


def run_stages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    stages: Iterable[str] = tuple(STAGES),
    file_format: str | None = None,
    check: Callable[[str, DataFrame], None] | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Run ``stages`` in pipeline order on the reports at ``input_path``.

    Each stage writes to its own directory and is marked complete once its tables are written and
    the optional ``check(name, result)`` callback returns. A rerun with the same ``output_dir``
    skips completed stages and overwrites partial output. Returns one row per stage, with the
    attempt that completed it and its result's row count.
    """
    selected_stages = set(stages)
    if not selected_stages or not selected_stages <= STAGES.keys():
        raise ValueError(
            f"Choose stages from {', '.join(STAGES)}; got {sorted(selected_stages)}"
        )
    chain = ChainHistory(read_raw_reports(spark, input_path, file_format), settings)
    out = OutputFolder(spark, output_dir)
    attempt_no = _begin_attempt(out, input_path, settings)

    summaries = []
    for stage_no, (name, stage) in enumerate(STAGES.items(), start=1):
        if name not in selected_stages:
            continue
        stage_out = OutputFolder(spark, out.path(name))
        record_path = out.path(f"_progress/{name}.json")
        record = files.read_json(spark, record_path)
        if record is None:
            log.info("Attempt %d runs stage %s", attempt_no, name)
            result = stage(chain, stage_out)
            if check:
                check(name, result)
            record = {"attempt_no": attempt_no}
            files.write_json(spark, record_path, record)
        summaries.append(
            stage_out.read(RESULT).agg(
                F.lit(stage_no).alias("stage_no"),
                F.lit(name).alias("stage_name"),
                F.lit(record["attempt_no"]).alias("attempt_no"),
                F.count("*").alias("rows_written"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_during: str = "sarima_search_job",
) -> DataFrame:
    """Simulate failure recovery by aborting the pipeline mid-stage and resuming to completion."""

    def inject_failure(stage_name: str, _: DataFrame) -> None:
        if stage_name == stop_during:
            raise RunStopped(stage_name)

    input_path = reports_path(spark, data_dir)
    output_root = OutputFolder.at(spark, output_dir).root
    with suppress(RunStopped):
        run_stages(spark, input_path, output_root, check=inject_failure)
    return run_stages(spark, input_path, output_root)
