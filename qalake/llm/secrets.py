"""Secrets in source code, configuration and prose: known shapes, and literals given to sensitive names.

Besides three textual shapes, a small lexer reads assignments and key-value syntax as pairs of a name
and a literal.  A name assigned to another name passes its literal on, so in `x = "…"; password = x`
the literal of `x` is judged as a password.  Literals are scored by the names they reach.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.session import ship_package

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
MASK = "[secret]"

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: The type in a declaration such as `name: Optional[str] = "…"`.
_TYPE = r"""(?:&(?:'\w+[\x20\t]+)?)?[A-Za-z_][\w.]*+(?:\[[^\]\n="]*+\]++|<[^>\n="]*+>++)?[?!]?"""
_PAIR = re.compile(
    r"""(?<![\w$.-])(["']?)(?P<name>[A-Za-z_$][\w$.-]*+)\1(?:(?<=["'])[\x20\t]*+\])?+"""
    rf"""(?:[?!]?[\x20\t]*+:[\x20\t]*+(?P<type>{_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{_TYPE})*+)(?:[\x20\t]*+=[\x20\t]*+(?=["'])|[\x20\t]++=[\x20\t]++)"""
    r"""|[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+)"""
    r"""(?:\"{3}(?P<block>(?:[^"\\]|\\.|"(?!""))*+)\"{3}|'{3}(?P<text>(?:[^'\\]|\\.|'(?!''))*+)'{3}|`(?P<tick>(?:[^`\\]|\\.)*+)`"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"'`,;(){}\[\]]++))"""
)
#: A further part of a literal that is put together with +.
_MORE = re.compile(r"""["']\s*+\+\s*+(["'])(?P<part>(?:(?!\1)[^\\\n]|\\.)*+)(?=\1)""")
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>(?P<value>[^<>]++)</(?P=name)>")
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: Code that fetches or makes a value, and so holds none: a call, a subscript or an attribute.
_CODE = re.compile(r"[A-Za-z_]\w*+(?:\.[A-Za-z_]\w*+)*+[(\[]|(?:[A-Za-z_]+\.)+[A-Za-z_]+(?![\w.+/=-])")
#: How much each part of a name says that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3, "token": 2, "private": 1, "auth": 1, "access": 1, "api": 1, "key": 1, "signing": 1, "encryption": 1}
_PLACEHOLDER = re.compile(r"(?i)\$\{|\{\{|^<.*>$|%\(|example|changeme|placeholder|redacted|your[_-]|^(.)\1*$|^(?:true|false|null|none|undefined)$")


def name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in _NAME_PARTS.findall(name))


def literal_score(literal: str) -> int:
    """0 for placeholders and short values; more for values that look random or mix kinds of characters."""
    if len(literal) < 8 or _PLACEHOLDER.search(literal):
        return 0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return int(entropy >= 2.5) + int(entropy >= 3.5) + int(kinds >= 2) + int(" " not in literal)


def sensitive_literals(text: str, threshold: int = 5) -> set[tuple[int, int]]:
    """Start and end of the literals whose best name and own looks together reach the threshold."""
    literals: list[tuple[str, int, int, str]] = []
    sources: dict[str, list[str]] = {}
    for m in _PAIR.finditer(text):
        name, kind = m["name"], m.lastgroup
        if kind == "bare" and _NAME.fullmatch(m["bare"]):
            sources.setdefault(name, []).append(m["bare"])
        elif m[kind]:
            literal, end = m[kind], m.end(kind)
            while kind in ("double", "single") and (more := _MORE.match(text, end)):
                literal, end = literal + more["part"], more.end("part")
            literals.append((name, m.start(kind), end, literal))
    if "</" in text:
        literals += [(m["name"], *m.span("value"), m["value"]) for m in _ELEMENT.finditer(text)]
    # From the most telling names back to those they were copied from: the first visit of a name is its best.
    best: dict[str, int] = {}
    for start in sorted({*sources, *(name for name, *_ in literals)}, key=name_score, reverse=True):
        waiting = [start]
        while waiting:
            name = waiting.pop()
            if name not in best:
                best[name] = name_score(start)
                waiting += sources.get(name, ())
    return {(a, b) for name, a, b, literal in literals if best[name] and (looks := literal_score(literal)) and best[name] + looks >= threshold}


def secret_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and where the secret value itself begins, by start and then kind."""
    if not text:
        return []
    spans = [("assign", m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6] if ":" in text or "=" in text else []
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        spans += [("literal", a, b, a) for a, b in sensitive_literals(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None) -> str | None:
    """The text with every secret value replaced; names, syntax and code that fetches a value stay."""
    out, at = [], 0
    spans = secret_spans(text)
    # In `password: string = "…"` the shape of an assignment takes the type for the value.
    types = {m.start("type") for m in _PAIR.finditer(text) if m["type"]} if any(s[0] == "assign" for s in spans) else ()
    for kind, _, end, value in sorted(spans, key=lambda s: s[3]):
        if kind == "assign" and (value in types or text[value - 1] not in "\"'" and _CODE.match(text, value)):
            continue
        if value >= at:
            out += [text[at:value], MASK]
        at = max(at, end)
    return text if not out else "".join(out) + text[at:]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every whole text: a row per input row with `id_column` and `spans`.

    `spans` lists kind, start, end (code points, end exclusive) and `value_start`; it is empty for
    null and empty texts.  Other columns are not carried, so they may have any names.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,value_start:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end", "value_start"), s)) for s in secret_spans(text)])

    return docs.select(F.col(id_column), spans(F.col(text_column).cast("string")).alias("spans"))


def mask_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with secret values in the text replaced by `[secret]`; null stays null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn(text_column, mask(F.col(text_column).cast("string")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
