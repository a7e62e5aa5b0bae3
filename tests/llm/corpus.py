"""Helpers for building small test corpora. All texts, keys and chat turns are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Él ÉL él\u00a0Straße 😀 İ\u2028K",
    "a\x00b c",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be con de er fa in la men no or pre ra si tion un ve".split()


def create_df(spark, schema, rows, partitions=3):
    """Create a repartitioned DataFrame from tuples, filling omitted trailing columns with null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def documents(spark, rows, partitions=3):
    return create_df(spark, DOCUMENTS_SCHEMA, rows, partitions)


def with_conflicting_columns(df, *column_names):
    """Add dummy columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'junk' AS `{name}`" for name in column_names))


def sample_rows(data_root, table_name, *columns):
    table = pq.read_table(
        f"{data_root}/sf0.001/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def prose(seed, num_words):
    """Generate seeded random text with few repeated words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with random tokens."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_udf(df):
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow", plan))
