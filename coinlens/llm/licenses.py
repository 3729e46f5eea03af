"""Licence scan: which licences a text names, and on what terms.

One Aho-Corasick automaton looks for all notice phrases and for the identifier tag in a
single pass over a text's words. Where it meets the tag, the licence expression behind it
is evaluated with a shunting-yard parser, so ``MIT OR (GPL-2.0-only AND BSD-3-Clause)``
yields the licences it names and whether permissive terms can be chosen. Only identifiers of
known licences and ``LicenseRef-`` names count; other words behind a tag end the expression.

Null and empty texts have no words and no licences. Repeated rows each get the same result.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.staging import table
from coinlens.llm.text import plain_words, utf8

# Phrases that name a licence outright, as lower-case words.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Phrases of licence texts and notices that imply a licence.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
# Licence families of identifiers, by prefix, and those without copyleft.
FAMILIES = ("apache", "mit", "bsd", "isc", "lgpl", "agpl", "gpl", "mpl", "epl", "cc-by", "cc0",
            "unlicense", "0bsd", "afl", "artistic", "bsl", "cddl", "cecill", "ecl", "eupl", "gfdl",
            "ms-pl", "ms-rl", "ncsa", "odbl", "odc-by", "ofl", "openssl", "osl", "postgresql", "psf",
            "python", "ruby", "sspl", "upl", "vim", "w3c", "wtfpl", "zlib", "zpl")
OWN = "licenseref-"
PERMISSIVE = {"apache", "mit", "bsd", "isc", "cc0", "unlicense", "cc-by", "0bsd", "afl", "artistic",
              "bsl", "ecl", "ncsa", "odc-by", "openssl", "postgresql", "psf", "python", "upl", "vim",
              "w3c", "zlib", "zpl"}
# What may follow ``with``: exceptions to a licence.
EXCEPTION = re.compile(r".*-exception(-[\d.]+)?|linux-syscall-note|additionref-.+")

_TAG_PLACE = re.compile(rb"spdx[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+license"
                        rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+identifier[ \t]*:?", re.I)
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

RESULT = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
          "base_labels:string,labels:string,score:double,permissive:boolean>")


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("name", NAMES), ("notice", NOTICES), ("tag", {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 1))
    found.make_automaton()
    return found


def _operand(name: str, exception: bool) -> tuple[frozenset[str], bool] | None:
    """The licence or exception of that name; None if there is none."""
    if exception:
        return (frozenset(), True) if EXCEPTION.fullmatch(name) else None
    if name.startswith(OWN):
        return frozenset([name]), False
    family = next((f for f in FAMILIES if name == f or name.startswith(f"{f}-")), None)
    return family and (frozenset([family]), family in PERMISSIVE and not name.startswith("cc-by-n"))


def evaluate(text: bytes, at: int = 0) -> tuple[frozenset[str], bool] | None:
    """Licences named by the expression that begins at ``at``, and whether it can be met
    under permissive terms alone.

    ``with`` binds tightest, then ``and``, then ``or``. Reading stops where the text no
    longer continues an expression; None if there is none.
    """
    values: list[tuple[frozenset[str], bool]] = []
    operators: list[str] = []

    def reduce(least: int) -> None:
        while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= least:
            operator = operators.pop()
            right, left = values.pop(), values.pop()
            if operator == "with":
                values.append(left)  # an exception only adds permissions
            elif operator == "and":
                values.append((left[0] | right[0], left[1] and right[1]))
            else:
                values.append((left[0] | right[0], left[1] or right[1]))

    operand_next = True
    while match := _TOKEN.match(text, at):
        token = match[1].decode().lower()
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and (value := _operand(token.rstrip(".:+"), operators[-1:] == ["with"])):
            values.append(value)
            operand_next = False
        elif not operand_next and token == ")" and "(" in operators:
            reduce(1)
            operators.pop()
        elif not operand_next and token in _PRECEDENCE:
            reduce(_PRECEDENCE[token])
            operators.append(token)
            operand_next = True
        else:
            break
        at = match.end()
    while operators and operand_next:  # an operator or bracket that nothing follows
        operand_next = operators.pop() == "("
    operators = [o for o in operators if o != "("]
    reduce(1)
    return values[-1] if values else None


def _scan(text: bytes) -> dict:
    words = plain_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base, labels, score, terms = [], set(), set(), 0.0, []
    tagged, spaces, counted = False, 0, 0
    for end, (kind, label, length) in _automaton().iter(line):
        if kind == "name":
            start = end - length
            # Matches come by their end, so an earlier start than the last is rare.
            spaces += line.count(" ", counted, start) if start >= counted else \
                -line.count(" ", start, counted)
            counted = start
            starts.append(spaces)
            base.add(label)
            score = max(score, 0.9)
        elif kind == "notice":
            labels.add(label)
            score = max(score, 0.7)
        else:
            tagged = True
    if tagged:
        for place in _TAG_PLACE.finditer(text):
            if value := evaluate(text, place.end()):
                labels |= value[0]
                terms.append(value[1])
                score = 1.0
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)),
            "score": score, "permissive": all(terms) if terms else None}


def _licenses(texts: pa.Array) -> pa.Array:
    return pa.array([_scan(t) for t in texts.to_pylist()], type=pa.struct([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
        ("score", pa.float64()), ("permissive", pa.bool_())]))


def licenses(column: str) -> Column:
    """Per text: word count, places where licence names stand (count, first and last word),
    their labels, all labels, the strength of the evidence (1 for an evaluated tag, 0.9 for
    a name, 0.7 for a notice, else 0), and whether every tag allows permissive terms."""
    return F.arrow_udf(_licenses, RESULT)(utf8(column))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", licenses("text").alias("found")).select("doc_id", "found.*")
