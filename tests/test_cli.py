import pyarrow.parquet as pq
import pytest

from linernotes.cli import main
from linernotes.registry import all_queries
from tests.support import timestamp_at, write_table


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_queries())
