"""Personal data in texts, found by rules and by weakly supervised labelers.

Fixed rules find email addresses, IP addresses, card and phone numbers.  Looser patterns
propose further spans, such as written-out addresses, phone numbers without a country code,
and secrets: tokens, keys and passwords that give access to someone's account.  Labelers that look at a span's format, at lists of known values and at its context vote
on every span, or abstain.  Expectation-maximisation estimates how reliable each labeler is
without any labelled data, and a logistic classifier trained on the resulting
probabilities decides which proposals are personal data.  All that is learned comes from
counts of vote patterns, of which there are few, whatever the number of texts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table

#: Kinds with a fixed rule, and all kinds.
RULED = ("email", "ip", "card", "phone")
KINDS = (*RULED, "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser patterns that propose spans.  Where a hint is given, only its surroundings are searched.
PROPOSALS = (
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I), re.compile(r"[(\[] ?at ?[)\]]", re.I)),
    ("phone", re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"), None),
    ("phone", re.compile(r"(?<![\w+.-])(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})[ /-][0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,3}(?![\w-])"), None),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"), re.compile(r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]")),
    ("secret", re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,199}[0-9])[\w+/-]{20,200}(?![\w+/-])", re.A), None),
)
#: Words before a span that speak for its kind, and words that speak against personal data.
CUES = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|address|reach|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(ip|ipv[46]|host|client|login|address|from|visitor|remote)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|payment|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|telephone|call|mobile|cell|fax|contact|reach|whatsapp|telefon|handy|t[eé]l[eé]fono?)\b", re.I),
    "secret": re.compile(r"(token|secret|passw(or)?d|pwd|credentials?|bearer|auth\w*|(api|access|private)[_ -]?key)\b", re.I),
}
COUNTER_CUES = re.compile(
    r"\b(version|isbn|issn|order|invoice|serial|part|model|ticket|example|commit|checksum|digest|revision|sha-?(1|256|512)|md5|uuid|doi|https?)\b", re.I
)
#: Top-level domains besides those of countries (two letters), card prefixes and country codes that are in wide use.
DOMAINS = frozenset(("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "app", "dev", "online", "shop", "site"))
CARD_PREFIXES = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
COUNTRIES = ("1", "20", "27", "30", "31", "32", "33", "34", "351", "353", "358", "36", "39", "40", "41", "420", "43", "44", "45", "46", "47", "48", "49", "52", "54", "55", "57", "60", "61", "62", "63", "64", "65", "66", "7", "81", "82", "84", "86", "90", "91", "92", "971", "972")
#: Openings that services give their keys, and lengths of keys in hexadecimal digits.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_", "pk_", "xox", "eyJ")
KEY_LENGTHS = (32, 40, 48, 64, 128)
HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
#: A value that is assigned to a name, as in ``name = "value"``.
ASSIGNED = re.compile(r"\w[\"']?\s?[=:]\s?[\"']?$")
#: Characters before a span in which cue words count.
CONTEXT = 40


def luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [x * 2 - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the fixed rules find, by kind and start."""
    found = [("email", *span) for span in find_emails(text)]
    for m in IP.finditer(text):
        parts = [x.lstrip("0") for x in m[0].split(".")]
        if all(len(x) < 4 and int(x or 0) <= 255 for x in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposed_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the looser patterns that overlap neither base spans nor each other."""
    found: list[tuple[str, int, int]] = []
    for kind, pattern, hint in PROPOSALS:
        starts, ends = [], []
        for start, end in sorted((s, e) for _, s, e in base + found):
            if ends and start < ends[-1]:
                ends[-1] = max(ends[-1], end)
            else:
                starts.append(start)
                ends.append(end)
        places = [(max(0, m.start() - 66), m.end() + 600) for m in hint.finditer(text)] if hint else [(0, len(text))]
        end = 0
        for low, high in places:
            for m in pattern.finditer(text, max(low, end), high):
                end = m.end()
                after = bisect_right(ends, m.start())
                if after == len(ends) or starts[after] >= end:
                    found.append((kind, *m.span()))
    return found


def looks_like_key(span: str) -> bool:
    """Whether a service may have issued the string as a key: by its opening, its length, or its mix of characters."""
    if HEX.fullmatch(span):
        return len(span) in KEY_LENGTHS
    changes = sum(a.isdigit() != b.isdigit() or a.isupper() != b.isupper() for a, b in zip(span, span[1:]))
    return span.startswith(KEY_PREFIXES) or changes * 4 > len(span)


def votes(text: str, kind: str, start: int, end: int, base: bool) -> str:
    """One letter per labeler: y, n, or - for abstaining.

    The labelers look at the span's rule (for secrets: whether it is assigned to a name), at lists of known
    values, at the words before the span, and at how varied its characters are.
    """
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits, rule = "".join(x for x in span if x in "0123456789"), "y" if base else "-"
    if kind == "email":
        ending = span.rpartition(".")[2].rpartition(" ")[2].strip(" )]").lower()
        known = ending in DOMAINS or len(ending) == 2
    elif kind == "card":
        known = digits.startswith(CARD_PREFIXES)
    elif kind == "phone":
        known = digits.startswith(COUNTRIES) if span[0] == "+" else 9 <= len(digits) <= 12 and digits[0] != "1" and digits[:2] != "00"
    elif kind == "secret":
        known, rule = looks_like_key(span), "y" if ASSIGNED.search(before) else "n"
    else:
        known = not digits.startswith(("0", "127", "255"))
    cue = "n" if COUNTER_CUES.search(before) else "y" if CUES[kind].search(before) else "-"
    varied = "-" if kind == "email" or len(set(span if kind == "secret" else digits)) > (9 if kind == "secret" else 3) else "n"
    return rule + ("y" if known else "n") + cue + varied


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("votes", pa.string())]))
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = base_spans(text)
            spans = [(*x, True) for x in base] + [(*x, False) for x in proposed_spans(text, base)]
            rows.append([{"kind": k, "start": s, "end": e, "base": b, "votes": votes(text, k, s, e, b)} for k, s, e, b in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "found"])


def estimate_reliability(patterns: list[str], counts: np.ndarray, passes: int = 60) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Given the truth, labelers are taken to vote independently.
    """
    code = np.array([["yn-".index(v) for v in p] for p in patterns])
    likely = np.clip(0.5 + 0.2 * ((code == 0).sum(1) - (code == 1).sum(1)), 0.1, 0.9)
    for _ in range(passes):
        log = np.zeros((2, len(code)))
        for truth, share in enumerate((1 - likely, likely)):
            weight = counts * share
            log[truth] = np.log(weight.sum() + 1)
            for labeler in code.T:
                seen = np.bincount(labeler, weight, 3) + 0.5
                log[truth] += np.log(seen / seen.sum())[labeler]
        likely = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return likely


def train_classifier(rows: list[tuple[str, str, int]]) -> dict[tuple[str, str], float]:
    """Probability of (kind, votes) from their counts: logistic regression on soft labels."""
    if not rows:
        return {}
    counts = np.array([n for *_, n in rows], float)
    soft = estimate_reliability([v for _, v, _ in rows], counts)
    x = np.array([[1, *(k == kind for kind in KINDS), *((c == "y") - (c == "n") for c in v)] for k, v, _ in rows], float)
    w, weight = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (weight * (p - soft)) + 1e-3 * w)
    return {(k, v): float(p) for (k, v, _), p in zip(rows, 1 / (1 + np.exp(-x @ w)))}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document, as ``kind:start:end`` in code points.

    The digest and the counts of ruled kinds cover what the fixed rules find; ``spans`` also holds
    what the classifier accepts, ``n_secret`` counts its secrets and ``n_spans`` all spans.  Null texts count as empty.  Each row is treated on its own, repeated
    rows too, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "struct<kind string, start long, end long, base boolean, votes string>"
    found = staged(docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {kind}, found array<{span}>"), "spans")
    patterns = found.select(F.explode("found").alias("x")).groupBy("x.kind", "x.votes").count().collect()
    classifier = train_classifier(sorted(map(tuple, patterns)))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1).to_pylist():
                spans = sorted((KINDS.index(x["kind"]), x["start"], x["end"], x["base"], x["votes"]) for x in spans)
                base = [x for x in spans if x[3]]
                every = [x for x in spans if x[3] or classifier[KINDS[x[0]], x[4]] >= 0.5]
                base_text, text = (",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e, *_ in xs) for xs in (base, every))
                counts = [sum(x[0] == k for x in every if x[3] or KINDS[k] not in RULED) for k in range(len(KINDS))]
                rows.append([*counts[: len(RULED)], hashlib.sha256(base_text.encode()).hexdigest(), text, *counts[len(RULED) :], len(every)])
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    names = [*(f"n_{k}" for k in RULED), "base_sha256", "spans", "n_secret", "n_spans"]
    kinds = [pa.string() if n in ("base_sha256", "spans") else pa.int64() for n in names]
    fields = ", ".join(f"{n} {'string' if k == pa.string() else 'long'}" for n, k in zip(names, kinds))
    return found.mapInArrow(decide, f"doc_id {kind}, {fields}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``."""
    return find_personal_data(table(spark, folder, "documents"))
