"""The command line runs jobs in the current session."""

import json
import os

from filingmap.__main__ import main
from tests.conftest import data_root


def test_search_and_report_from_the_command_line(spark, capsys):
    folder = os.path.join(data_root(), "sf0.001")
    assert main(["search", "--tables", folder, "--keyword", "inc"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert rows and all("Inc" in r["name"] or "INC" in r["name"].upper() for r in rows)
    assert main(["report", "--tables", folder, "--cik", "0", "--start", "2016-01-01",
                 "--end", "2016-01-31"]) == 0
    record = json.loads(capsys.readouterr().out.splitlines()[0])
    assert record == {"name": None, "period": "From 2016-01-01 to 2016-01-31",
                      "countries": [], "cities": []}
