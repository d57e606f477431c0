"""Tests that final word count output is written atomically and is unaffected by backlogs, late data and crashes."""

import time
from pathlib import Path

import pytest

from tests.made_up import BASE_EPOCH_SECONDS, epoch_micros, add_stream_file
from tests.support import collect_sorted, read_text_lines
from tests.test_enrichment import Crash
from tidetally import jobs
from tidetally.streaming.settings import ChangedSettings

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


class WordCountHarness:
    """Writes input messages, builds the word count job and snapshots its output directories after each write."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.seen: list[dict] = []
        self._sent = 0

    def send(self, *lines: tuple[float, str | None], partition: int = 0) -> None:
        rows = [
            (
                "log",
                partition,
                offset,
                epoch_micros(second),
                None,
                None,
                line and line.encode(),
            )
            for offset, (second, line) in enumerate(lines, self._sent)
        ]
        self._sent += len(rows)
        add_stream_file(self.folder / "inbox", "text_messages", rows)
        # Spark processes files in modification time order, so keep the timestamps distinct.
        time.sleep(0.02)

    def job(self, batch_seconds: int = 10, **kwargs):
        args = (
            str(self.folder / "inbox"),
            "log",
            str(self.folder / "out/counts"),
            str(self.folder / "job"),
        )
        job = jobs.final_word_count_job(self.spark, *args, batch_seconds, **kwargs)
        original_write = job.output.write
        job.output.write = lambda counts: original_write(counts) or self.seen.append(
            self.folders()
        )
        return job

    def folders(self) -> dict[int, list[str]]:
        output_dirs = (self.folder / "out").glob("counts-*")
        return {
            int(path.name.removeprefix("counts-")) // 1000
            - BASE_EPOCH_SECONDS: read_text_lines(path)
            for path in output_dirs
        }


def backlog_in_any_order(counting):
    counting.send((1, "a b"), (25, "d"))
    counting.send((2, "a"), (10, "c"), (26, None))
    counting.send((19, "c"), (27, "d"))
    job = counting.job(source_options=ONE_FILE_PER_TRIGGER).run_available()
    first = ["a\t2", "b\t1"]
    second = ["c\t2"]
    third = ["d\t2"]
    assert counting.seen == [
        {10: first},
        {10: first, 20: second},
        {10: first, 20: second, 30: third},
    ]
    manifest_rows = collect_sorted(job.manifest.read().drop("folder"))
    assert manifest_rows == [
        (BASE_EPOCH_SECONDS + 10, 2, 2, 3),
        (BASE_EPOCH_SECONDS + 20, 3, 1, 2),
        (BASE_EPOCH_SECONDS + 30, None, 1, 2),
    ]
    assert job.late.read().isEmpty()


def lagging_partition(counting):
    counting.send((3, "slow"), partition=1)
    counting.send((1, "fast"), (25, "fast"))
    job = counting.job()

    def after_batch(batch_id):
        if batch_id == 0:
            counting.send((4, "slow"), (12, "slow"), partition=1)
        else:
            job.request_stop()

    job.run_until_stopped(0.05, after_batch)
    assert counting.seen[0] == {10: ["fast\t1", "slow\t2"]}


def late_lines(counting):
    counting.send((1, "a"), (11, "b"))
    counting.job().run_available()
    counting.send((2, "a late"), (21, "c"))
    job = counting.job().run_available()
    assert counting.folders() == {10: ["a\t1"], 20: ["b\t1"], 30: ["c\t1"]}
    assert collect_sorted(job.late.read()) == [
        (BASE_EPOCH_SECONDS + 10, "a", 1),
        (BASE_EPOCH_SECONDS + 10, "late", 1),
    ]
    assert collect_sorted(job.corrected().drop("batch_end")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("late", 1),
    ]
    with pytest.raises(ChangedSettings, match="batch_seconds was 10"):
        counting.job(60).run_available()


def stop_before_the_backlog_is_read(counting):
    counting.send((1, "a"), (11, "b"), (21, "c"))
    counting.send((12, "b"))
    job = counting.job(source_options=ONE_FILE_PER_TRIGGER)
    job.run_until_stopped(0.05, lambda _: job.request_stop())
    assert counting.folders() == {10: ["a\t1"]}
    counting.job().run_available()
    assert counting.folders() == {10: ["a\t1"], 20: ["b\t2"], 30: ["c\t1"]}


def crash_before_each_record(counting):
    counting.send((1, "a a"), (11, "b"))
    for crash_step in range(3):
        job = counting.job()

        def add_or_crash(
            step, entry, original_add=job._journal.add, crash_step=crash_step
        ):
            if step == crash_step:
                raise Crash
            original_add(step, entry)

        job._journal.add = add_or_crash
        with pytest.raises(Crash):
            job.run_available()
    job = counting.job().run_available()
    assert all(snapshot[10] == ["a\t2"] for snapshot in counting.seen)
    assert collect_sorted(job.result().select("word", "n", "round_no")) == [
        ("a", 2, 1),
        ("b", 1, None),
    ]


def silence_across_a_restart(counting):
    counting.send((1, "a"), (11, "b"))

    def crash(_):
        raise Crash

    with pytest.raises(Crash):
        counting.job(silence_seconds=0.2).run_until_stopped(0.05, crash)
    assert counting.folders() == {10: ["a\t1"]}
    job = counting.job(silence_seconds=0.2)
    job.finish = lambda: None
    job.run_available()
    assert counting.seen == [{10: ["a\t1"]}, {10: ["a\t1"], 20: ["b\t1"]}]


CASES = {
    case.__name__: case
    for case in (
        backlog_in_any_order,
        lagging_partition,
        late_lines,
        stop_before_the_backlog_is_read,
        crash_before_each_record,
        silence_across_a_restart,
    )
}


@pytest.mark.parametrize("name", CASES)
def test_output_directories_are_complete_and_immutable(
    spark, tmp_path_factory, side_by_side, request, name
):
    side_by_side(
        request,
        lambda name: CASES[name](
            WordCountHarness(spark, tmp_path_factory.mktemp("final-words"))
        ),
    )
