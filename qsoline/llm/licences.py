"""Licence scans: texts that are, word for word, a known licence or licence notice.

A text is brought to a canonical form, in which letter case, punctuation, white
space, copyright statements and equivalent spellings make no difference, and its
digest is looked up among those of known licences.  The whole text is looked up, and so
is each of its lines, since notices usually stand alone on one.

A null or empty text, like one of punctuation only, matches nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from qsoline.sources.tables import read_table

# Spellings that make no difference to a licence: each is read as the one after it.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze",
    "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized",
    "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "https": "http",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "labour": "labor", "licence": "license", "licences": "licenses", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

# Digests of the canonical form of whole licences, by SPDX identifier.
LICENCE_DIGESTS = {
    "Apache-2.0": "e87dea5078ce2faaea46d3475af18d30a5c0ac0f09425b60b3e0c6569f72f8d2",
    "BSD-3-Clause": "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651",
    "CC0-1.0": "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    "GPL-1.0": "df6be0ef8450813e8086ffa782c39595bbed54061f3073efbe78160084f5f2f3",
    "GPL-2.0": "0c0df65a88a31c1289c333fe88eaa5a1208319c8056ca7695fe7415c79255a0b",
    "GPL-3.0": "1c5db3a9706da330620b6cba254c3d98d654fc625c04908e63e64d0ade6861e3",
    "ISC": "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
    "LGPL-2.0": "4401e0261a8caf4fd55eeb0e816fda06bbc9e4b2605767f5ffdf843a5c70e07e",
    "LGPL-2.1": "599d9303049b507aa89582ee08dd4ddaba298764648558e7bf8e78309807bfaa",
    "LGPL-3.0": "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    "MIT": "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c",
    "MPL-1.1": "d8d0b06e50958b0eba5a23fe34f89208823600494dec35f53d75d38796963973",
    "MPL-2.0": "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
}

# Notices that name a licence, by SPDX identifier.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-all-rights-reserved",
}

# A copyright statement: a mark with a year, a placeholder, a second mark or, at the start of a
# paragraph, a name.  It goes on to the end of the sentence or paragraph, or to the words that
# follow such statements in licences, so line breaks play no part.  The patterns expect a text from
# _with_short_gaps, where a vertical tab marks the start of a paragraph; so they take linear time.
_MARK = r"(?:\bcopyright\b|\(c\)|©)"
_STATEMENT = re.compile(
    rf"(?:{_MARK}(?:[\s:]*{_MARK})+|©|{_MARK}[\s:]*(?:by\s+)?(?=(?:19|20)\d\d|[\[<{{]|year\b|yyyy\b)"
    r"|\v(?-i:Copyright)\s+(?!licen[cs]e|notice|and\b|law|act\b|holder|owner|statement)"
    r"(?:by\s+)?(?-i:[A-Z]))"
    r".*?(?:\Z|(?<!\binc)(?<!\bltd)(?<!\bco)(?<!\bcorp)(?<!\b\w)\.(?=\s|\Z)|(?=\n\s*\n"
    r"|\b(?:all\s+rights\s+reserved|everyone\s+is\s+permitted|permission\s+(?:is|to)|redistribution"
    r"|licen[cs]ed\s+under|released\s+under|\w+\s+comes\s+with|this|the\s+above)\b))",
    re.IGNORECASE | re.DOTALL)
_STATEMENT_WITH_RIGHTS = re.compile(
    _STATEMENT.pattern + r"(?:\W{0,100}all\s+rights\s+reserved\b)?", re.IGNORECASE | re.DOTALL)
_WORD = re.compile(r"[^\W_]+")
_DIGESTS = StructType([StructField("whole", StringType()),
                       StructField("lines", ArrayType(StringType()))])


_GAP = re.compile(r"\s+")
_BEFORE_COPYRIGHT = re.compile(r"(?:\A|(?<=\w))\W*+(?=Copyright\s)")


def _with_short_gaps(text: str) -> str:
    """``text`` with one or two characters for each stretch of white space, two line feeds between paragraphs.

    "Copyright" gets a vertical tab in front where it is the first word of a paragraph.
    """
    text = _GAP.sub(lambda gap: (" ", "\n", "\n\n")[min(gap[0].count("\n"), 2)], text)
    return _BEFORE_COPYRIGHT.sub(lambda gap: gap[0] + "\v" if gap.start() == 0 or "\n\n" in gap[0] else gap[0], text)


def _canonical(text: str, left_out: re.Pattern[str]) -> str:
    if _has_mark(text):
        text = left_out.sub("\n\n", _with_short_gaps(text))
    same = EQUIVALENT.get
    return " ".join([same(w, w) for w in _WORD.findall(text.lower())])


def _has_mark(text: str) -> bool:
    lower = text.lower()
    return "copyright" in lower or "(c)" in lower or "©" in lower


def canonical_lines(text: str) -> list[str]:
    """The canonical form of each line that has any words besides a copyright statement."""
    return [c for line in text.split("\n") if (c := _canonical(line, _STATEMENT))]


def canonical_text(text: str) -> str:
    """The canonical form of the whole text, however its lines are broken.

    "All rights reserved" after a copyright statement counts only when nothing else is left.
    """
    return _canonical(text, _STATEMENT_WITH_RIGHTS) or _canonical(text, _STATEMENT)


def digest(canonical: str) -> str:
    return hashlib.sha256(canonical.encode("utf-8", "replace")).hexdigest()


def licence_digests(texts: Mapping[str, str]) -> dict[str, str]:
    """Digest -> identifier for licence or notice texts given as text -> identifier."""
    return {digest(canonical_text(t)): name for t, name in texts.items()}


@F.arrow_udf(_DIGESTS)
def digests(texts: pa.Array) -> pa.Array:
    """Digest of each whole text and the distinct digests of its lines."""
    whole, lines, ends = [], [], [0]
    for text in texts:
        value = text.as_py() or ""
        found = canonical_lines(value)
        canonical = canonical_text(value) if _has_mark(value) else " ".join(found)
        whole.append(digest(canonical) if canonical else None)
        lines += map(digest, dict.fromkeys(found))
        ends.append(len(lines))
    return pa.StructArray.from_arrays(
        [pa.array(whole, pa.string()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines, pa.string()))],
        names=["whole", "lines"])


def scan_licences(docs: DataFrame, known: Mapping[str, str] | None = None) -> DataFrame:
    """Per row: ``doc_id, text_digest, licence`` of the whole text, and ``notices`` of its lines.

    ``known`` maps digests to identifiers (see :func:`licence_digests`).
    """
    known = known or {d: name for name, d in LICENCE_DIGESTS.items()} | licence_digests(NOTICES)
    table = docs.sparkSession.createDataFrame(list(known.items()), "whole string, licence string")
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    listed = F.array(*[F.lit(d) for d in known])
    scanned = docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.whole", "d.lines")
    return (scanned.join(F.broadcast(table), "whole", "left")  # one row per known licence
            .select("doc_id", F.col("whole").alias("text_digest"), "licence",
                    F.array_sort(F.array_distinct(F.transform(
                        F.array_intersect("lines", listed), lambda d: names[d]))).alias("notices")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences and licence notices in every document, to leave out what may not be used."""
    return scan_licences(read_table(spark, root, "documents"))
