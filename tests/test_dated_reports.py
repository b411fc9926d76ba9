"""The report suite by date, with settings from the command line, against a plain-Python model."""

import re
from collections import Counter, defaultdict

import pytest

from loglens.__main__ import main
from loglens.sources.report_io import read_dated_report_lines

PATTERN, LEVELS = "([A-Z][5-9][f-w]){2,}", "(WARN)|(FATAL)"
SETTINGS = [
    f"--pattern={PATTERN}", f"--level-pattern={LEVELS}", "--keyword=WARN (", "--separator=|",
    "--distribution-name=d", "--ranked-bins-name=b", "--level-counts-name=l", "--max-length-name=m",
]
# Made-up lines; the last one of each day has no valid minute.
DAYS = {
    "app.2024-03-12.log": ["23:59 WARN ( A5fA5f", "23:59 WARN ( A5fA5f", "23:59 WARN A5fB6gB6g", "00:00 FATAL WARN ( A5fA5f,x", "00:01 FATAL", "24:00 WARN A5f"],
    "app.2024-03-13.log": ["23:59 FATAL A5fA5f\r", "", "10:10 INFO WARN ( A5fA5f", "1 FATAL Z9wZ9wZ9wZ9w"],
    "app.2024-02-31.log": ["01:02 WARN A5fA5f"],
    "app.log": ["01:02 WARN A5fA5f"],
}


def want():
    reports = defaultdict(list)
    for name, lines in DAYS.items():
        reports[name[4:-4] if name[4:11] == "2024-03" else None] += lines
    out = Counter()
    for day, lines in reports.items():
        levels, longest, busiest, lists = Counter(), {}, Counter(), defaultdict(list)
        for line in lines:
            level, instance = re.search(LEVELS, line), re.search(PATTERN, line)
            minute = re.match("([01][0-9]|2[0-3]):([0-5][0-9])", line)
            if level:
                levels[level[0]] += 1
                if instance:
                    longest[level[0]] = max(longest.get(level[0], 0), len(instance[0]))
            if instance and minute:
                after = (int(minute[1]) * 60 + int(minute[2]) + 1) % 1440
                label = f"{minute[0]}-{after // 60:02d}:{after % 60:02d}"
                busiest[label] += "WARN (" in line
                if level:
                    lists[f"{label} {level[0]}"].append(instance[0])
        out.update((day, "l", f"{level},{n}") for level, n in levels.items())
        out.update((day, "m", f"{level},{n}") for level, n in longest.items())
        out.update((day, "b", f"{n},{label}") for label, n in busiest.items() if n)
        out.update((day, "d", f"{key},{len(found)} => {'|'.join(sorted(found))}") for key, found in lists.items())
    return out


@pytest.fixture
def logs(tmp_path):
    for i, (name, lines) in enumerate(DAYS.items()):
        folder = tmp_path / "logs" / f"host{i}"
        folder.mkdir(parents=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(tmp_path / "logs")


def test_reports_by_date(spark, logs, tmp_path):
    out = str(tmp_path / "out")
    main(["report-suite", "--by-date", "--logs", logs, "--out", out, *SETTINGS])
    found = [tuple(r) for name in "bdlm" for r in read_dated_report_lines(spark, f"{out}/{name}", name).collect()]
    assert Counter((day and str(day), name, line) for day, name, line in found) == want()


def test_bad_clocks_stop_the_run_on_request(spark, logs, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(Exception, match="no valid minute in line: 1 FATAL"):
        main(["report-suite", "--by-date", "--on-bad-clock=fail", "--logs", logs, "--out", str(out), *SETTINGS])
    assert not (out / "_manifest").exists()
    # Lines that no minute report counts may lack a minute.
    main(["report-suite", "--on-bad-clock=fail", "--logs", f"{logs}/host0", "--out", str(out), *SETTINGS])
    assert (out / "_manifest").exists()
