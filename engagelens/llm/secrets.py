"""Finding credentials in documents, and telling live ones from copied examples.

Every candidate value is followed through the corpus: an example key from a manual is
found with many owners, while a credential that leaked sits with one. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table


class Kind(NamedTuple):
    """A kind of credential; ``group`` of its pattern is the secret value itself."""

    name: str
    pattern: str
    group: int
    least: int


#: Sensitive assignments, cloud access keys, long hexadecimal strings, and tokens with a vendor's prefix.
KINDS = (
    Kind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
    Kind("vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{10,}", 0, 15),
)
BASE = ("assign", "access", "hex")
#: A value found with this many owners or more is a copied example.
COPIED_OWNERS = 3

#: What stands in for a credential in manuals and templates.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your|insert|redacted|secret|passw|test|foo|bar|abcdef|12345|"
    r"(.)\1{3}"
)

_SPANS = "array<struct<start: int, kind: int, end: int, value: bigint, random: boolean>>"
#: Matches whose places are added up at a time. Each step copies what the steps before it found.
_RUN = 128


def looks_random(value: Column) -> Column:
    """Whether a value has the form of a generated credential: long, varied and without telling words."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= 7
    return (F.length(value) >= 10) & value.rlike("[0-9]") & varied & ~value.rlike(_PLACEHOLDER)


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """All spans of one kind in characters, from the lengths of the matches and of what lies between."""
    none = F.array().cast(_SPANS)
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
    )

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["gap"])
        end = so_far["at"] + length(piece)
        value = F.regexp_extract(piece["match"], kind.pattern, kind.group)
        span = F.struct(
            begin.alias("start"),
            F.lit(number).alias("kind"),
            end.alias("end"),
            F.xxhash64(value).alias("value"),
            looks_random(value).alias("random"),
        )
        new = F.when(F.length(value) >= kind.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(so_far["found"], new).alias("found"))

    def spans_of(run: Column) -> Column:
        start = F.struct(run["at"].alias("at"), none.alias("found"))
        return F.aggregate(run["pieces"], start, step, lambda last: last["found"])

    # Runs first find out where they begin, then each one places its own matches.
    runs = F.transform(
        F.sequence(F.lit(1), F.size(pieces), F.lit(_RUN)), lambda i: F.slice(pieces, i, F.lit(_RUN))
    )
    ends = F.aggregate(
        runs,
        F.array(F.lit(0)),
        lambda ends, run: F.array_append(
            ends, F.aggregate(run, F.element_at(ends, -1), lambda at, piece: at + length(piece))
        ),
    )
    runs = F.arrays_zip(runs.alias("pieces"), F.slice(ends, 1, F.size(runs)).alias("at"))
    return F.when(text.rlike(kind.pattern), F.flatten(F.transform(runs, spans_of))).otherwise(none)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","
    )


def _number_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def value_owners(found: DataFrame) -> DataFrame:
    """For each candidate value how many owners and repositories have it.

    ``found`` has one row per ``value``, ``owner`` and ``repository``, repeats allowed;
    those without an owner count as one owner. Counting goes from repositories up to
    owners, so a value that is everywhere is merged before it moves.
    """
    places = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )


def secret_report(
    docs: DataFrame, owner: Column, repository: Column, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each row of ``docs`` the credentials in its text.

    ``spans`` lists all of them by place, ``base`` those of the BASE kinds, both as
    ``kind:start:end`` in characters, end exclusive. ``n_copied`` counts spans whose value
    many owners have, ``n_live`` those of the others that look like generated credentials, and
    ``n_dummy`` the rest, such as "changeme". A null or empty text has none. Repeated
    rows are reported row by row. Other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*[_spans(body, kind, i) for i, kind in enumerate(KINDS)]))
    rows = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            owner.alias("owner"),
            repository.alias("repository"),
            spans.alias("spans"),
        ),
        "secrets",
    )
    single = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    single = single.select("row", "owner", "repository", "span.value", "span.random")
    copied = F.col("owners") >= COPIED_OWNERS
    owners = single.join(value_owners(single), "value").groupBy("row")
    owners = owners.agg(
        F.count_if(copied).alias("n_copied"),
        F.count_if(~copied & F.col("random")).alias("n_live"),
        F.count_if(~copied & ~F.col("random")).alias("n_dummy"),
    )
    base = F.filter("spans", lambda x: x["kind"] < len(BASE))
    numbers = [_number_of(i).alias(f"n_{name}") for i, name in enumerate(BASE)]
    return rows.join(owners, "row", "left").select(
        F.col("key").alias(key),
        *numbers,
        _written(base).alias("base"),
        _written(F.col("spans")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied", "n_dummy")),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; its source is the owner, with a repository per language."""
    docs = read_table(spark, data_dir, "documents")
    report = secret_report(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return report.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
        "n_live",
        "n_copied",
        "n_dummy",
    )
