"""Test that the README examples run."""

import re
from pathlib import Path

from stayrisk import session

README = Path(__file__).parents[1] / "README.md"


def test_python_examples(spark, awkward_dir, monkeypatch, capsys):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    examples = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    exec("\n".join(examples), {"data_dir": awkward_dir})
    assert capsys.readouterr().out.count("average_precision") == 2
