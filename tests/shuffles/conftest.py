import re

import pytest

from slotlake.storage.dataset import Dataset


@pytest.fixture
def shuffled(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df) -> list[set[str]]:
        capsys.readouterr()
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#\d+", line)) for line in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written by any Dataset during the test."""
    written_dfs, original_writer = [], Dataset._writer

    def capture_write(dataset, df):
        written_dfs.append(df)
        return original_writer(dataset, df)

    monkeypatch.setattr(Dataset, "_writer", capture_write)
    return written_dfs
