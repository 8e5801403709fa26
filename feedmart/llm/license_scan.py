"""Licences stated in texts, by ordered signature rules.

A rule is a regular expression for one way in which one licence is stated: by a
sentence of its own text, by its standard header, by a link, or by its name in
one of the usual statements. Rules read lower-case words with single blanks between them, so a statement may
run over several lines. Only the surroundings of licence keywords are looked
at, and only by the rules of the licences whose keyword they hold. Where
matches overlap, a match inside the interval of a match with a higher priority
is dropped, so "CC BY-NC 4.0" is not also reported as "CC BY".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.spans import located, no_spans
from feedmart.llm.work import stored, table

#: Phrases that are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licences by label: keywords of which every mention holds one, and the name in lower-case words.
LICENSES = {
    "0bsd": ("0bsd", r"0bsd"),
    "afl-3.0": ("academic", r"academic free license(?: v(?:ersion )?)? ?3(?:\.0)?"),
    "agpl-3.0": ("affero", r"gnu affero general public license(?: v(?:ersion )?)? ?(?:3(?:\.0)?)?"),
    "agpl-3.0-short": ("agpl", r"(?:gnu )?agpl ?(?:v(?:ersion )?)?3?(?:\.0)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license v?(?:ersion )?1\.1"),
    "apache-2.0": ("apache", r"apache(?: software)?(?: license)? ?v?(?:ersion )?2(?:\.0)?"),
    "artistic-1.0": ("artistic", r"artistic license ?(?:v(?:ersion )?)?1(?:\.0)?"),
    "artistic-2.0": ("artistic", r"artistic license ?(?:v(?:ersion )?)?2(?:\.0)?"),
    "bsd": ("bsd", r"bsd"),
    "bsd-2-clause": ("bsd freebsd", r"(?:simplified bsd|2 clause bsd|bsd 2 clause|freebsd)"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|3 clause bsd|bsd 3 clause|revised bsd)"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|4 clause bsd|bsd 4 clause)"),
    "bsl-1.0": ("boost", r"boost software license ?(?:v(?:ersion )?)?(?:1\.0)?"),
    "busl-1.1": ("business", r"business source license ?(?:v(?:ersion )?)?(?:1\.1)?"),
    "cc-by-3.0": ("cc creative", r"(?:creative commons attribution|cc by) 3\.0"),
    "cc-by-4.0": ("cc", r"cc by 4\.0"),
    "cc-by-nc-4.0": ("cc", r"cc by nc(?: 4\.0)?"),
    "cc-by-nc-nd-4.0": ("cc", r"cc by nc nd(?: 4\.0)?"),
    "cc-by-nc-sa-4.0": ("cc", r"cc by nc sa(?: 4\.0)?"),
    "cc-by-nd-4.0": ("cc", r"cc by nd(?: 4\.0)?"),
    "cc-by-sa-3.0": ("cc", r"cc by sa 3\.0"),
    "cc-by-sa-4.0": ("cc", r"cc by sa(?: 4\.0)?"),
    "cc0-1.0": ("cc0", r"cc0(?: 1\.0)?"),
    "creative-commons-by": ("creative", r"creative commons attribution(?: 4\.0)?(?: international)?"),
    "creative-commons-by-nc": ("creative", r"creative commons attribution non ?commercial(?: 4\.0)?(?: international)?"),
    "creative-commons-by-sa": ("creative", r"creative commons attribution share ?alike(?: 4\.0)?(?: international)?"),
    "cddl-1.0": ("cddl", r"cddl ?(?:1\.0)?"),
    "cecill-2.1": ("cecill", r"cecill ?(?:v?2(?:\.1)?)?"),
    "cpal-1.0": ("cpal", r"cpal ?(?:1\.0)?"),
    "cpl-1.0": ("common", r"common public license ?(?:v(?:ersion )?)?(?:1\.0)?"),
    "ecl-2.0": ("educational", r"educational community license ?(?:v(?:ersion )?)?(?:2\.0)?"),
    "epl-1.0": ("eclipse", r"eclipse public license ?(?:v(?:ersion )?)?1(?:\.0)?"),
    "epl-2.0": ("eclipse", r"eclipse public license ?(?:v(?:ersion )?)?2(?:\.0)?"),
    "eupl-1.2": ("european", r"european union public licen[sc]e ?(?:v(?:ersion )?)?(?:1\.[12])?"),
    "gfdl-1.3": ("documentation", r"gnu free documentation license ?(?:v(?:ersion )?)?(?:1\.[123])?"),
    "gpl-1.0": ("general", r"gnu general public license ?v?(?:ersion )?1(?:\.0)?"),
    "gpl-2.0": ("general", r"gnu general public license ?v?(?:ersion )?2(?:\.0)?"),
    "gpl-3.0": ("general", r"gnu general public license ?v?(?:ersion )?3(?:\.0)?"),
    "gpl-2.0-short": ("gpl", r"(?:gnu )?gpl ?(?:v(?:ersion )?)?2(?:\.0)?"),
    "gpl-3.0-short": ("gpl", r"(?:gnu )?gpl ?(?:v(?:ersion )?)?3(?:\.0)?"),
    "isc": ("isc", r"isc(?: license)?"),
    "lgpl-2.1": ("lesser", r"gnu lesser general public license ?v?(?:ersion )?2(?:\.1)?"),
    "lgpl-3.0": ("lesser", r"gnu lesser general public license ?v?(?:ersion )?3(?:\.0)?"),
    "lgpl-short": ("lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion )?)?[23]?(?:\.[01])?"),
    "lppl-1.3": ("latex", r"latex project public license ?(?:v(?:ersion )?)?(?:1\.3c?)?"),
    "mit": ("mit expat", r"(?:mit|expat)(?: license)?"),
    "mit-0": ("mit", r"mit no attribution"),
    "mpl-1.1": ("mozilla", r"mozilla public license ?v?(?:ersion )?1\.1"),
    "mpl-1.1-short": ("mpl", r"mpl ?v?1\.1"),
    "mpl-2.0-short": ("mpl", r"mpl ?v?2(?:\.0)?"),
    "mpl-2.0": ("mozilla", r"mozilla public license ?v?(?:ersion )?2(?:\.0)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "odbl-1.0": ("database", r"open (?:data commons open )?database license ?(?:v?1\.0)?"),
    "odc-by-1.0": ("commons", r"open data commons attribution license ?(?:v?1\.0)?"),
    "ofl-1.1": ("font", r"(?:sil )?open font license ?(?:v(?:ersion )?)?(?:1\.1)?"),
    "osl-3.0": ("software", r"open software license ?(?:v(?:ersion )?)?(?:3\.0)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "psf-2.0": ("python", r"python software foundation license ?(?:v(?:ersion )?)?2?"),
    "ruby": ("ruby", r"ruby license"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1.0": ("universal", r"universal permissive license ?(?:v?1\.0)?"),
    "vim": ("vim", r"vim license"),
    "w3c": ("w3c", r"w3c software(?: and document)?(?: notice and)? license"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib(?: libpng)?(?: license)?"),
    "zpl-2.1": ("zope", r"zope public license ?(?:v(?:ersion )?)?(?:2\.1)?"),
}

#: Ways of stating a licence: priority (higher wins), confidence, and the words around its name.
STATEMENTS = {
    "identifier": (5, 1.0, r"spdx license identifier {name}"),
    "grant": (4, 0.95, r"(?:licen[sc]ed|released|distributed|available|published|made available|provided) "
                       r"under (?:the )?(?:terms of (?:the )?)?{name}"),
    "terms": (3, 0.9, r"(?:under|subject to) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{name}"
                        r"(?:(?<=licen[sc]e)|(?<=[0-9])| licen[sc]e)"),
    "title": (2, 0.8, r"(?:the )?{name} licen[sc]e"),
    "heading": (1, 0.7, r"licen[sc]e (?:is )?(?:the )?{name}"),
}
PHRASE_CONFIDENCE = 0.5

#: Sentences, headers and links that only one licence has: label, keyword, and the wording. They outrank all statements.
SIGNATURES = [
    ("mit", "obtaining", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated"),
    ("mit", "noninfringement", r"warranties of merchantability fitness for a particular purpose and noninfringement. in no event shall the authors or"),
    ("mit-0", "opensource.org", r"opensource.org licenses? mit 0"),
    ("mit", "opensource.org", r"opensource.org licenses? mit"),
    ("bsl-1.0", "obtaining", r"free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsl-1.0", "boost.org", r"boost.org license 1 0.txt"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following"),
    ("bsd-2-clause", "opensource.org", r"opensource.org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource.org", r"opensource.org licenses? bsd 3 clause"),
    ("isc", "fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "fee", r"modify and or distribute this software for any purpose with or without fee is hereby granted. the software is provided"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense.org", r"unlicense.org"),
    ("wtfpl", "fuck", r"do what the fuck you want to"),
    ("apache-2.0", "apache.org", r"apache.org licenses license 2.0"),
    ("apache-1.1", "apache.org", r"apache.org licenses license 1.1"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2.0 the license"),
    ("gpl-1.0", "general", r"gnu general public license as published by the free software foundation. either version 1"),
    ("gpl-2.0", "general", r"gnu general public license as published by the free software foundation.? either version 2"),
    ("gpl-2.0", "general", r"gnu general public license (?:version 2 )?as published by the free software foundation.? version 2"),
    ("gpl-2.0", "general", r"gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3.0", "general", r"gnu general public license as published by the free software foundation.? (?:either )?version 3"),
    ("gpl-3.0", "general", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2.0", "general", r"gnu general public license version 2 june 1991"),
    ("lgpl-2.0", "library", r"gnu library general public license as published by the free software foundation.? (?:either )?version 2"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license as published by the free software foundation.? (?:either )?version 2.1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license as published by the free software foundation.? (?:either )?version 3"),
    ("agpl-3.0", "affero", r"gnu affero general public license as published by the free software foundation.? (?:either )?version 3"),
    ("gpl-2.0", "gnu.org", r"gnu.org licenses (?:old licenses )?gpl 2.0"),
    ("gpl-3.0", "gnu.org", r"gnu.org licenses gpl 3.0"),
    ("lgpl-2.1", "gnu.org", r"gnu.org licenses (?:old licenses )?lgpl 2.1"),
    ("lgpl-3.0", "gnu.org", r"gnu.org licenses lgpl 3.0"),
    ("agpl-3.0", "gnu.org", r"gnu.org licenses agpl 3.0"),
    ("gfdl-1.3", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v. 2.0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1.1"),
    ("mpl-2.0", "mozilla.org", r"mozilla.org (?:en us )?mpl 2.0"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license v?(?:ersion )?2.0"),
    ("epl-1.0", "eclipse", r"made available under the terms of the eclipse public license v?(?:ersion )?1.0"),
    ("epl-2.0", "eclipse.org", r"eclipse.org legal epl 2.0"),
    ("cddl-1.0", "common", r"subject to the terms of the common development and distribution license"),
    ("artistic-2.0", "artistic", r"everyone is permitted to copy and distribute verbatim copies of this license document.{1,40}artistic license 2.0"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("ofl-1.1", "scripts.sil.org", r"scripts.sil.org ofl"),
    ("psf-2.0", "python", r"psf is making python available to licensee"),
    ("postgresql", "postgresql", r"postgresql database management system.{1,40}permission to use copy modify"),
    ("cc0-1.0", "creativecommons.org", r"creativecommons.org publicdomain zero 1.0"),
    ("cc-pdm-1.0", "creativecommons.org", r"creativecommons.org publicdomain mark 1.0"),
    ("cc-by-nc-nd-4.0", "creativecommons.org", r"creativecommons.org licenses by nc nd 4.0"),
    ("cc-by-nc-sa-4.0", "creativecommons.org", r"creativecommons.org licenses by nc sa 4.0"),
    ("cc-by-nc-4.0", "creativecommons.org", r"creativecommons.org licenses by nc 4.0"),
    ("cc-by-nd-4.0", "creativecommons.org", r"creativecommons.org licenses by nd 4.0"),
    ("cc-by-sa-4.0", "creativecommons.org", r"creativecommons.org licenses by sa 4.0"),
    ("cc-by-4.0", "creativecommons.org", r"creativecommons.org licenses by 4.0"),
    ("cc-by-nc-nd-3.0", "creativecommons.org", r"creativecommons.org licenses by nc nd 3.0"),
    ("cc-by-nc-sa-3.0", "creativecommons.org", r"creativecommons.org licenses by nc sa 3.0"),
    ("cc-by-nc-3.0", "creativecommons.org", r"creativecommons.org licenses by nc 3.0"),
    ("cc-by-nd-3.0", "creativecommons.org", r"creativecommons.org licenses by nd 3.0"),
    ("cc-by-sa-3.0", "creativecommons.org", r"creativecommons.org licenses by sa 3.0"),
    ("cc-by-3.0", "creativecommons.org", r"creativecommons.org licenses by 3.0"),
    ("cc-by-sa-2.0", "creativecommons.org", r"creativecommons.org licenses by sa 2.0"),
    ("cc-by-2.0", "creativecommons.org", r"creativecommons.org licenses by 2.0"),
]
#: Names with a version that say enough without any statement.
MENTIONS = [
    ("gpl-2.0", "gpl", r"gpl (?:v|version )2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"gpl (?:v|version )3(?:\.0)?"),
    ("gpl-2.0", "gpl", r"gplv2"),
    ("gpl-3.0", "gpl", r"gplv3"),
]
SIGNATURE, MENTION = (6, 1.0), (0, 0.6)  # priority and confidence

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Longer keywords first, so that none is taken for its beginning. A version may follow at once, as in "gplv3".
KEYWORDS = sorted({k for keywords, _ in LICENSES.values() for k in keywords.split()} | {k for _, k, _ in SIGNATURES},
                  key=lambda k: (-len(k), k))
KEYWORD = rf"(?<![a-z0-9])(?:{'|'.join(k.replace('.', '[.]') for k in KEYWORDS)})(?!(?!v(?![a-z]))[a-z])"
#: Every statement and signature holds one of these.
CUE = ("under|subject to|licen[sc]e|permission|permitted|hereby|software|source|unencumbered|what the|gpl|creativecommons|sil[.]org|"
       "advertising|mpl|epl|noninfringement|licensee")
PHRASE_GATE = r"(?i)license|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by"


def rules() -> dict[str, list[dict]]:
    """Every licence in every statement, by keyword."""
    found: dict[str, list[dict]] = {}
    for label, (keywords, name) in LICENSES.items():
        for keyword in keywords.split():
            found.setdefault(keyword, []).extend(
                {"label": label.removesuffix("-short"), "priority": priority, "confidence": confidence,
                 "pattern": rf"(?<![a-z0-9]){statement.format(name=f'(?:{name})')}(?![a-z0-9])"}
                for priority, confidence, statement in STATEMENTS.values())
    for wordings, (priority, confidence) in ((SIGNATURES, SIGNATURE), (MENTIONS, MENTION)):
        for label, keyword, wording in wordings:
            found.setdefault(keyword, []).append({
                "label": label, "priority": priority, "confidence": confidence,
                "pattern": rf"(?<![a-z0-9]){wording}(?![a-z0-9])"})
    return found


RULES = rules()
#: No rule repeats a part without bound, so none matches more characters than its pattern has.
REACH = max(len(rule["pattern"]) for group in RULES.values() for rule in group)


def surroundings(plain: Column) -> Column:
    """The parts of ``plain`` within ``REACH`` characters of a keyword; parts that touch are one."""
    far = lambda gap: F.concat(F.left(gap, F.lit(REACH)), F.lit("\n"), F.right(gap, F.lit(REACH)))
    near = F.zip_with(F.split(plain, KEYWORD, -1), F.regexp_extract_all(plain, F.lit(KEYWORD), F.lit(0)),
                      lambda gap, word: F.concat(F.when(F.length(gap) > 2 * REACH, far(gap)).otherwise(gap),
                                                 F.coalesce(word, F.lit(""))))
    return F.filter(F.array_distinct(F.split(F.array_join(near, ""), "\n", -1)), lambda part: part.rlike(CUE))


def statements(part: Column) -> Column:
    """``label`` and ``confidence`` of the statements in ``part`` that lie in no stronger one."""
    by_keyword = F.from_json(F.lit(json.dumps(RULES)), "map<string,array<struct<"
                             "label:string,priority:int,confidence:double,pattern:string>>>")
    keywords = F.array_distinct(F.regexp_extract_all(part, F.lit(KEYWORD), F.lit(0)))
    holding = F.filter(F.flatten(F.transform(keywords, lambda keyword: by_keyword[keyword])),
                       lambda rule: F.call_function("rlike", part, rule["pattern"]))
    matches = F.flatten(F.transform(holding, lambda rule: F.transform(
        located(part, rule["pattern"], "statement"), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["confidence"].alias("confidence")))))
    # Of two equal statements the longer one wins.
    wins = lambda a, b: ((a["start"] <= b["start"]) & (a["end"] >= b["end"]) & (
        (a["priority"] > b["priority"])
        | (a["priority"] == b["priority"]) & (a["end"] - a["start"] > b["end"] - b["start"])))
    # An array of one, so that the matches are found once and not for each comparison.
    kept = F.flatten(F.transform(F.array(matches), lambda found: F.filter(
        found, lambda b: ~F.exists(found, lambda a: wins(a, b)))))
    return F.transform(kept, lambda m: F.struct(m["label"].alias("label"), m["confidence"].alias("confidence")))


def phrases(text: Column) -> Column:
    """Matches of ``PHRASES`` as spans whose ``start`` is the number of the first word."""
    lower = F.translate(F.regexp_replace(text, SEPARATORS, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    spaces = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    # With one blank before the first word, word n has n + 1 blanks before it.
    return F.when(text.rlike(PHRASE_GATE), F.transform(
        located(F.concat(F.lit(" "), F.ltrim(lower), F.lit(" ")), rf"(?<= )(?:{'|'.join(PHRASES)})(?= )", "phrase",
                spaces),
        lambda s: s.withField("start", s["start"] - 1))).otherwise(no_spans())


def licenses_report(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts name none and score 0. ``score`` is the confidence
    of the clearest statement. Repeated rows are reported once each; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    gate = text.rlike(f"(?i){KEYWORD}")
    plain = F.when(gate, F.regexp_replace(F.lower(text), r"[^a-z0-9.+]+", " ")).otherwise("")
    rows = stored(docs.select(
        "doc_id", F.size(F.array_remove(F.split(text, SEPARATORS, -1), "")).cast("bigint").alias("n_words"),
        phrases(text).alias("phrases"), plain.alias("plain")).select(
        "doc_id", "n_words", "phrases",
        F.array_distinct(F.flatten(F.transform(surroundings(F.col("plain")), statements))).alias("stated")), "licences")
    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.transform("phrases", lambda s: labels[s["value"]])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    starts = F.transform("phrases", lambda s: s["start"])
    phrase_score = F.when(F.size("phrases") > 0, F.lit(PHRASE_CONFIDENCE)).otherwise(F.lit(0.0))
    confidence = F.array_max(F.transform("stated", lambda s: s["confidence"]))
    return rows.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("stated", lambda s: s["label"]))).alias("labels"),
        F.greatest(phrase_score, F.coalesce(confidence, F.lit(0.0))).alias("score"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licenses_report(table(spark, folder, "documents"))
