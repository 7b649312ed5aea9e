"""Secret scans: fixed patterns, and character models for what they miss.

Fixed patterns find assignments to secret names, access key ids and long
hexadecimal strings. Their values are samples of random strings; other long
words of the same texts are samples of ordinary identifiers. Two first-order
Markov models of characters are trained on them, and a further token is reported
when its log-likelihood ratio, per character, is above `least`.

Training counts the character pairs of all documents, so that rare samples count
in a corpus of any size. Positions count code points. NULL counts as an empty
text, repeated rows are scanned alike, and a corpus without samples of either
kind adds no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
N = len(ALPHABET) + 1
CODES = np.full(256, N - 1, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(N - 1)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
KINDS = ("assign", "access", "hex", "random")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as listed) and end of what the fixed patterns find."""
    low = text.lower()
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(h in low for h in ASSIGN_HINTS) else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def transitions(tokens: list[str]) -> np.ndarray:
    """How often each character follows each other one within the tokens."""
    data = np.frombuffer("\n".join(tokens).encode("ascii", "replace"), np.uint8)
    codes, apart = CODES[data], data == ord("\n")
    return np.bincount((codes[:-1] * N + codes[1:])[~apart[:-1] & ~apart[1:]], minlength=N * N)


def samples(text: str) -> tuple[list[str], list[str]]:
    """Random strings and ordinary identifiers of a text.

    An assigned value of letters only is neither: it may be a word, as in
    `password: required`.
    """
    spans = pattern_spans(text)
    secret = [(k, re.split("[:=\\s\"']+", text[a:b])[-1]) for a, k, b in spans]
    if not spans:
        return [], WORD.findall(text)
    inside = {i for a, _, b in spans for i in range(a, b)}
    return [s for k, s in secret if k or re.search("[0-9]", s)], [m[0] for m in WORD.finditer(text) if m.start() not in inside]


def fit_characters(docs: DataFrame) -> np.ndarray | None:
    """Log-likelihood ratio, random over ordinary, of each character pair."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, N * N))
        for batch in batches:
            for text in batch["text"]:
                for kind, tokens in enumerate(samples(text or "")):
                    if tokens:
                        total[kind] += transitions(tokens)
        kind, pair = np.nonzero(total)
        yield pd.DataFrame({"kind": kind, "pair": pair, "n": total[kind, pair]})

    rows = (docs.select("text").mapInPandas(counted, "kind int, pair int, n double")
            .groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect())
    total = np.zeros((2, N, N))
    for r in rows:  # at most 2 x 69 x 69
        total[r["kind"], r["pair"] // N, r["pair"] % N] = r["n"]
    if not total[0].sum() or not total[1].sum():
        return None
    smooth = total + 0.5
    chance = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return (chance[0] - chance[1]).ravel()


def secret_spans(text: str | None, ratio: np.ndarray | None, least: float = 1.0) -> list[tuple[str, int, int]]:
    """Kind, start and end of all secrets of a text, by start."""
    text = text or ""
    spans = pattern_spans(text)
    if ratio is not None:
        taken = [(a, b) for a, _, b in spans]
        for m in TOKEN.finditer(text):
            token = m[0]
            if any(a < m.end() and m.start() < b for a, b in taken):
                continue
            codes = CODES[np.frombuffer(token.encode(), np.uint8)]
            if ratio[codes[:-1] * N + codes[1:]].mean() >= least:
                spans.append((m.start(), 3, m.end()))
    return [(KINDS[k], a, b) for a, k, b in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document."""
    ratio = fit_characters(docs)

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(text: pd.Series) -> pd.Series:
        return text.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, ratio)])

    return docs.select("doc_id", spans("text").alias("spans"))


def masked_column(text: Column, ratio: np.ndarray | None) -> Column:
    """The text with its secrets replaced by their kind in brackets."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        def clean(value: str | None) -> str | None:
            out, at = [], 0
            for kind, a, b in secret_spans(value, ratio):
                if a >= at:
                    out += [value[at:a], f"[{kind.upper()}]"]
                at = max(at, b)
            return value if not out else "".join([*out, value[at:]])
        return texts.map(clean, na_action="ignore")

    return cleaned(text)
