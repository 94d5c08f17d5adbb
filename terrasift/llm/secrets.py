"""Secret scans: known patterns, and strings whose format looks like a credential's.

The patterns find assignments, access ids and long hexadecimal strings. Their findings
label a sample of credentials, from which one probabilistic automaton per kind learns
the format; another learns the other long strings of the corpus. Every long string that
no pattern covers is then scored: it counts as a secret if a credential's automaton
makes it far more likely than the ordinary one.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from terrasift.llm.automata import Automaton
from terrasift.llm.tables import map_texts, stored
from terrasift.session import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")  # strings that automata score
SHORTEST_VALUE = 8  # characters of an assigned value
EXAMPLES = 1_000  # distinct strings per kind that an automaton is fitted on at most, those with the lowest hash
MARGIN = 10.0  # how much likelier a credential's format must be, as a logarithm
ENOUGH = 20  # examples from which on MARGIN suffices; with fewer it grows as their sampling error does
HIDDEN = "[secret]"

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
Formats = dict[str, Automaton]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in code points, by start and then kind. Findings of one kind don't overlap."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def other_strings(text: str, spans: list[Span]) -> list[Span]:
    """Long strings outside the given spans, which come by start."""
    found, at, covered = [], 0, 0  # spans before `at` start before the string's end; `covered` is their farthest end
    for match in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at].start < match.end():
            covered = max(covered, spans[at].end)
            at += 1
        if covered <= match.start():
            found.append(Span("format", *match.span()))
    return found


def secret_spans(text: str, formats: Formats) -> list[Span]:
    """All findings in a text: those of the patterns, and other strings with a credential's format."""
    spans = pattern_spans(text)
    if "format" in formats and len(formats) > 1:
        for span in other_strings(text, spans):
            value = text[span.start:span.end]
            usual = formats["format"].likelihood(value)
            if any(formats[kind].likelihood(value) > usual + _margin(formats[kind], formats["format"])
                   for kind in formats if kind != "format"):
                spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _margin(*automata: Automaton) -> float:
    return MARGIN * math.sqrt(max(1.0, ENOUGH / min(automaton.examples for automaton in automata)))


def learn_formats(documents: DataFrame, text: str = "text", examples: int = EXAMPLES) -> Formats:
    """One automaton per kind of finding in `documents`, and one ("format") for other long strings.

    Kinds without examples get none.
    """
    def examples_of(value: str | None) -> tuple:
        value = value or ""
        spans = pattern_spans(value)
        named = [(s.kind, ASSIGN.match(value, s.start)[1] if s.kind == "assign" else value[s.start:s.end]) for s in spans]
        return (list({*named, *(("format", value[s.start:s.end]) for s in other_strings(value, spans))}),)

    pair = StructType([StructField("kind", StringType()), StructField("value", StringType())])
    texts = documents.select(F.col(text).alias("text"))
    found = map_texts(texts, "text", [StructField("found", ArrayType(pair))], lambda: examples_of, drop=["text"])
    found = stored(found.select(F.inline("found")).distinct(), "examples")
    formats = {}
    for kind in KINDS:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        if rows:
            formats[kind] = Automaton(row.value for row in rows)
    return formats


def find_secrets(documents: DataFrame, formats: Formats, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add `spans`: array of (kind, start, end) in code points. NULL and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(formats)
    return map_texts(documents, text, [StructField(spans, ArrayType(SPAN))],
                     lambda: lambda value, known=shared.value: (secret_spans(value or "", known),))


def hide_secrets(documents: DataFrame, formats: Formats, text: str = "text") -> DataFrame:
    """Replace every secret in `text` by `HIDDEN`. NULL stays NULL."""
    shared = documents.sparkSession.sparkContext.broadcast(formats)

    def prepare():
        def convert(value: str | None) -> tuple[str | None]:
            parts, at = [], 0
            for span in secret_spans(value or "", shared.value):
                if span.start >= at:
                    parts += [value[at:span.start], HIDDEN]
                at = max(at, span.end)
            return ("".join([*parts, value[at:]]) if parts else value,)
        return convert

    return map_texts(documents, text, [StructField(text, StringType())], prepare).select(documents.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a digest of those that the patterns find."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, learn_formats(documents))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *counts[:3], F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), counts[3])
