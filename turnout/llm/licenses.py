"""Licence scan by sentences: known licence sentences become identifiers, and rules match sequences of them.

A text is cut into sentences, these are normalised, and each one gives the identifiers of all known patterns that fit, in
order. Rules are tried in order, from long licence texts to single notices; a rule that fits takes its identifiers out of
the sequence, so a notice inside a full licence is not reported again. SPDX tags name their licences themselves. All
steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may stand between the name of a GNU licence and the number of its version, and what allows later versions.
_UNTIL_VERSION = r"(?:(?!gnu |\bversion|\bv\.? ?\d)[^\x01]){1,60}(version|v)\.? ?"
_OR_LATER = r"(\.\d)?(\+|( of the license)?,? or,? (\(?at your option\)?,? )?(any )?later)"

#: Identifiers of licence sentences, with the pattern that a normalised sentence holds. Words count for the first that fits.
SENTENCES = (
    ("apache2", r"licensed under (the )?apache license,? (version )?2(\.0)?\b"),
    ("apacheObey", r"you may not use this file except in compliance with the license"),
    ("apacheCopy", r"you may obtain a copy of the license at"),
    ("asIsLaw", r"unless required by applicable law or agreed to in writing, software"),
    ("apacheTerms", r"see the license for the specific language governing permissions and limitations"),
    ("mitGrant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mitKeep", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("mitAsIs", r"the software is provided \"?as is\"?, without warranty of any kind"),
    ("mitLiability", r"in no event shall the authors or copyright holders be liable for any claim"),
    ("mit", r"(released|licensed|distributed|available) under (the )?(terms of the )?(mit|expat) license"),
    ("iscGrant", r"permission to use, copy, modify, and(/or)? distribute this software for any purpose"),
    ("iscAsIs", r"the software is provided \"?as is\"? and the author disclaims all warranties"),
    ("bsdGrant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsdSource", r"redistributions of source code must retain the (above )?copyright notice"),
    ("bsdBinary", r"redistributions in binary form must reproduce the (above )?copyright notice"),
    ("bsdEndorse", r"neither the name of .{1,120} may be used to endorse or promote products"),
    ("bsdAdvert", r"all advertising materials mentioning features or use of this software must display"),
    ("bsdAsIs", r"this software is provided by .{1,120} \"?as is\"? and any express or implied warranties"),
    ("agpl3", r"gnu affero general public license,? (as published .{1,60} )?(either )?(version|v) ?3"),
    ("lgplLater", rf"gnu (lesser|library) general public license{_UNTIL_VERSION}[23]{_OR_LATER}"),
    ("lgpl", r"gnu (lesser|library) general public license"),
    ("gpl3Later", rf"gnu general public license{_UNTIL_VERSION}3{_OR_LATER}"),
    ("gpl2Later", rf"gnu general public license{_UNTIL_VERSION}2{_OR_LATER}"),
    ("gpl3", rf"gnu general public license{_UNTIL_VERSION}3"),
    ("gpl2", rf"gnu general public license{_UNTIL_VERSION}2"),
    ("gplHope", r"distributed in the hope that it will be useful, but without any warranty"),
    ("gplCopy", r"you should have received a copy of the gnu (\w+ )?general public license"),
    ("gplMore", r"see the gnu (\w+ )?general public license for more details"),
    ("mpl2", r"subject to the terms of the mozilla public license,? (v\.|version) ?2"),
    ("cc0", r"(cc0|creative commons zero)"),
    ("ccByNcSa", r"(cc[ -]by-nc-sa|attribution- ?noncommercial- ?sharealike)"),
    ("ccByNcNd", r"(cc[ -]by-nc-nd|attribution- ?noncommercial- ?noderiv)"),
    ("ccByNc", r"(cc[ -]by-nc|attribution- ?noncommercial)"),
    ("ccBySa", r"(cc[ -]by-sa|attribution- ?sharealike)"),
    ("ccByNd", r"(cc[ -]by-nd|attribution- ?noderiv)"),
    ("ccBy", r"(cc[ -]by\b|creative commons attribution)"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("allRights", r"all rights reserved"),
)

#: Licences, with the sequence of identifiers that stands for each; "?" marks those that may be missing. In order.
RULES = (
    ("Apache-2.0", "apache2 apacheObey? apacheCopy? asIsLaw? apacheTerms?"),
    ("BSD-4-Clause", "bsdGrant bsdSource bsdBinary bsdAdvert bsdEndorse? bsdAsIs?"),
    ("BSD-3-Clause", "bsdGrant bsdSource bsdBinary bsdEndorse bsdAsIs?"),
    ("BSD-2-Clause", "bsdGrant bsdSource bsdBinary bsdAsIs?"),
    ("MIT", "mit? mitGrant mitKeep mitAsIs? mitLiability?"),
    ("ISC", "iscGrant iscAsIs?"),
    ("AGPL-3.0", "agpl3 gplHope? gplMore? gplCopy?"),
    ("LGPL-or-later", "lgplLater gplHope? lgpl? lgpl?"),
    ("LGPL", "lgpl gplHope? lgpl? lgpl?"),
    ("GPL-3.0-or-later", "gpl3Later gplHope? gplMore? gplCopy?"),
    ("GPL-2.0-or-later", "gpl2Later gplHope? gplMore? gplCopy?"),
    ("GPL-3.0-only", "gpl3 gplHope? gplMore? gplCopy?"),
    ("GPL-2.0-only", "gpl2 gplHope? gplMore? gplCopy?"),
    ("MIT", "mit"), ("MPL-2.0", "mpl2"), ("CC0-1.0", "cc0"), ("CC-BY-NC-SA", "ccByNcSa"), ("CC-BY-NC-ND", "ccByNcNd"),
    ("CC-BY-NC", "ccByNc"), ("CC-BY-SA", "ccBySa"), ("CC-BY-ND", "ccByNd"), ("CC-BY", "ccBy"), ("Unlicense", "unlicense"),
    ("all-rights-reserved", "allRights"),
)

_SPDX_NAME = r"[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?"
_SPDX_TERM = rf"\(*{_SPDX_NAME}\)*"
#: An SPDX tag with its licence expression, and one licence in such an expression, with its exception.
SPDX_TAG = rf"(?i)spdx-licen[sc]e-identifier:[ \t]*({_SPDX_TERM}(?:[ \t]+(?:and|or|with)[ \t]+{_SPDX_TERM})*)"
SPDX_LICENSE = rf"(?i)(?<![a-z0-9.+:-])(?!(?:and|or|with)[ \t]){_SPDX_NAME}(?:[ \t]+with[ \t]+{_SPDX_NAME})?"

#: Every known sentence holds one of these, so other sentences need no further look.
LEGAL_WORDS = (r"(?i)licen[sc]e|permission|permitted|redistribut|copyright|warrant|all\s+rights\s+reserved|creative\s+commons|cc0|"
               r"cc(?:-|\s+)by|attribution-|advertising\s+materials|endorse\s+or\s+promote|unless\s+required\s+by|public\s+domain")


def legal_sentences(text: Column) -> Column:
    """The sentences of a text that may be about licences, in order and without comment marks at line starts.

    A sentence ends at a full stop, question or exclamation mark before white space, at an empty line, or after an SPDX tag. It
    goes on after "v." and the short forms in company names, which licence notices hold in mid-sentence.
    """
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?://+|#+|/?\*+/?|--+|;+|%+)[ \t]*", "")
    plain = F.regexp_replace(plain, SPDX_TAG, "$0\n\n")
    return F.filter(F.split(plain, r"(?<=[.?!])(?<!\b(?i:v|inc|ltd|co|corp)\.)\s+|\n\s*\n"), lambda s: s.rlike(LEGAL_WORDS))


def normalised(sentence: Column) -> Column:
    """A sentence with single spaces, lower case letters, one kind of quotation mark and "license" in one spelling."""
    quotes = F.translate(F.lower(F.regexp_replace(sentence, r"\s+", " ")), "“”‘’`'\x01", '""""""')
    return F.trim(F.replace(quotes, F.lit("licence"), F.lit("license")))


def sentence_ids(sentence: Column) -> Column:
    """The identifiers of all that a sentence says about licences, in order, or ``unknown`` alone.

    Each pattern in turn replaces the words that it fits by its identifier between marks, which no later one reads. An SPDX tag
    gives ``spdx:`` with the name of each of its licences.
    """
    marked = normalised(F.regexp_replace(sentence, SPDX_TAG, " "))
    for name, pattern in SENTENCES:
        marked = F.regexp_replace(marked, pattern.replace(".{", r"[^\x01]{"), f"\x01{name}\x01")
    named = F.regexp_extract_all(F.regexp_extract(sentence, SPDX_TAG, 1), F.lit(SPDX_LICENSE), F.lit(0))
    found = F.concat(F.regexp_extract_all(marked, F.lit("\x01([^\x01]+)\x01"), F.lit(1)),
                     F.transform(named, lambda name: F.concat(F.lit("spdx:"), name)))
    return F.transform(F.array(found), lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit("unknown"))))[0]


def _sequence(rule: str) -> str:
    """A pattern for a rule over identifiers that each have a space behind them."""
    return r"(?<!\S)" + "".join(f"(?:{name.rstrip('?')} ){'?' if name.endswith('?') else ''}" for name in rule.split())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentence_ids, n_unknown`` for each row of ``documents``.

    ``licenses`` has each licence found in the whole text once, in the order of the rules, then those that only SPDX tags name.
    ``n_unknown`` counts sentences with legal words that no pattern fits. Null and empty texts have empty lists.
    """
    ids = F.coalesce(F.flatten(F.transform(legal_sentences(F.col("text")), sentence_ids)), F.array().cast("array<string>"))
    found = documents.select(F.col("doc_id").cast("long"), ids.alias("sentence_ids"))
    with_ids = F.filter("sentence_ids", lambda x: (x != "unknown") & ~F.startswith(x, F.lit("spdx:")))
    tagged = F.transform(F.filter("sentence_ids", lambda x: F.startswith(x, F.lit("spdx:"))), lambda x: F.substring(x, 6, 2**31 - 1))
    rest = F.when(F.size(with_ids) > 0, F.concat(F.array_join(with_ids, " "), F.lit(" "))).otherwise("")
    found = found.withColumn("rest", rest).withColumn("licenses", F.array().cast("array<string>"))
    steps = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(_sequence(rule)).alias("pattern")) for name, rule in RULES])
    start = F.struct(F.col("rest").alias("rest"), F.col("licenses").alias("licenses"))
    matched = F.aggregate(steps, start, lambda state, rule: F.when(
        F.regexp_like(state["rest"], rule["pattern"]),
        F.struct(F.regexp_replace(state["rest"], rule["pattern"], F.lit("")).alias("rest"),
                 F.array_append(state["licenses"], rule["name"]).alias("licenses"))).otherwise(state))
    return found.select(
        "doc_id", F.array_distinct(F.concat(
            F.when(F.col("rest") == "", F.col("licenses")).otherwise(matched["licenses"]), tagged)).alias("licenses"),
        "sentence_ids", F.size(F.filter("sentence_ids", lambda x: x == "unknown")).alias("n_unknown"))
