"""Pytest plugin that runs large test selections in parallel, with one Spark session per process.

Jobs on small tables are dominated by single-threaded query planning, so one session leaves most
cores idle. Each worker claims one whole module at a time, and the coordinator reports all results.
Set ``TEST_WORKERS=1`` to run everything in a single process.
"""

import json
import os
import subprocess
import sys
import tempfile
import time
from itertools import groupby
from pathlib import Path

import pytest

_CLAIMS_DIR_ENV_VAR = "LASTRO_TEST_CLAIMS"
_MIN_MODULES = 6
# These modules take the longest, so they are scheduled first.
_SLOW_MODULES = (
    "jobs",
    "incremental",
    "replays",
    "risk",
    "withdrawal",
    "streaming",
    "batches",
    "layout",
)


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session: pytest.Session) -> bool | None:
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    num_workers = int(
        os.environ.get("TEST_WORKERS", min(4, (os.cpu_count() or 1) // 2))
    )
    if session.testsfailed or session.config.option.collectonly:
        return None
    if _CLAIMS_DIR_ENV_VAR in os.environ:
        _run_worker(session, modules, Path(os.environ[_CLAIMS_DIR_ENV_VAR]))
    elif num_workers > 1 and len(modules) >= _MIN_MODULES:
        with tempfile.TemporaryDirectory() as shared_dir:
            _run_coordinator(session, num_workers, Path(shared_dir))
    else:
        return None
    return True


def _run_worker(
    session: pytest.Session, modules: list[list[pytest.Item]], shared_dir: Path
) -> None:
    """Run each module that no other worker has claimed, appending reports to a shared file."""
    hook = session.config.hook
    coordinator_pid = os.getppid()

    class ReportRecorder:
        def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
            record = hook.pytest_report_to_serializable(
                config=session.config, report=report
            )
            with (shared_dir / "reports").open("ab", buffering=0) as reports:
                reports.write(json.dumps(record).encode() + b"\n")

    session.config.pluginmanager.register(ReportRecorder())
    modules.sort(
        key=lambda items: items[0].path.stem.removeprefix("test_") not in _SLOW_MODULES
    )
    for module_index, items in enumerate(modules):
        try:
            (shared_dir / f"claim-{module_index}").mkdir()
        except FileExistsError:
            continue
        # After a module's last test, tear down all but the session-scoped fixtures.
        for item, next_item in zip(items, [*items[1:], session]):
            hook.pytest_runtest_protocol(item=item, nextitem=next_item)
            if (shared_dir / "stop").exists() or os.getppid() != coordinator_pid:
                return


def _run_coordinator(
    session: pytest.Session, num_workers: int, shared_dir: Path
) -> None:
    """Start the workers and forward their reports as if the tests had run in this process."""
    config, finished = session.config, set()
    command = [sys.executable, "-m", "pytest", *config.invocation_params.args]
    with (shared_dir / "reports").open("a+b") as reports, (shared_dir / "output").open(
        "w"
    ) as output:
        processes = [
            subprocess.Popen(
                [*command, f"--basetemp={shared_dir}/files-{worker_id}"],
                cwd=config.invocation_params.dir,
                env={**os.environ, _CLAIMS_DIR_ENV_VAR: str(shared_dir)},
                stdout=output,
                stderr=output,
            )
            for worker_id in range(num_workers)
        ]
        running, partial_line = True, b""
        while running:
            time.sleep(0.5)
            running = any(process.poll() is None for process in processes)
            *lines, partial_line = (partial_line + reports.read()).split(b"\n")
            for record in map(json.loads, lines):
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=record
                )
                config.hook.pytest_runtest_logreport(report=report)
                if report.when == "teardown":
                    finished.add(report.nodeid)
            if session.shouldfail:
                (shared_dir / "stop").touch()
    if session.shouldfail:
        raise session.Failed(session.shouldfail)
    if num_unfinished := len(session.items) - len(finished):
        output_tail = (shared_dir / "output").read_text(errors="replace")[-2000:]
        pytest.exit(
            f"{num_unfinished} tests did not finish:\n{output_tail}",
            pytest.ExitCode.TESTS_FAILED,
        )
