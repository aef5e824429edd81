from __future__ import annotations

import pytest

#: Made-up texts for the tests.
PROSE = "the river runs past an old mill and the miller counts his sacks of grain before the rain comes down again"
SHARED = "This notice stands at the foot of every page of the site."


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, blanks, ties, repeated rows, a very long text and columns whose names
    operators use themselves."""
    words = PROSE.split()
    varied = [" ".join(f"{w}{(i * 7 + k) % 13}" for k, w in enumerate(words * 4)) for i in range(6)]
    rows = [(i, f"{text}\n{SHARED}\n \t{SHARED.upper()} \nend {i}") for i, text in enumerate(varied)]
    rows += [(10, None), (11, ""), (12, "  \n\t"), (13, "one"), (14, varied[0] + " again"), (15, varied[0] + " again")]
    rows += [(15, varied[0] + " again"), (None, varied[1]), (16, "#*$ a  b\r\n" * 30), (17, " ".join(varied) * 40), (-3, SHARED)]
    rows = [(i, text, "clash", 1) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3).checkpoint()
