import pytest
from pyspark.sql import functions as F

from mercata.llm.common import ship

#: Made-up rows: nulls, empty, blank and long texts, repeats, and texts of a few words.
TEXTS = [
    None, "", " \n\t", "one", "a b c", "a b c", "A b  C", "long " * 3000, "Ünïcödé 😀 ▁ text\x00", "x" * 5000,
    *["\n".join(f"line {i} of the passage that both documents share, with enough words to count" for i in range(k, k + 6)) for k in (0, 0, 1)],
]


@pytest.fixture(scope="session")
def docs(spark):
    """``documents`` with odd rows, a null id, and further columns whose names operators use themselves."""
    ship(spark)
    rows = [(None if i == 4 else i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else "a.example.com", len(t or ""), "x", 1)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, shard int").withColumns(
        {name: F.lit("x") for name in ("row", "bucket", "component", "removed part", "label", "host", "order", "value")})
