"""License scan by ordered signature rules.

Each rule is a regular expression for one way of naming one license: its full or short name in a
phrase, its SPDX identifier, or a sentence of its own text. A rule runs only on texts that hold its
keyword, so nearly all texts cost one keyword test. Detections that lie inside a stronger
rule's detection are dropped: the notice "licensed under the GNU Lesser General Public License"
reports the LGPL and not also the GPL that its words contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.spans import NOT_WORD, lower_ascii, match_spans, outermost, with_computed, words

#: Phrases whose places are always reported, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: How sure a phrase alone makes us that a text names its license.
PHRASE_CERTAINTY = 0.7
_VERSION = r"(?:(?: |-)?v?[0-9]+(?:\.[0-9]+)*(?:-only|-or-later|\+)?)?"
_CC = r"cc(?: |-)by"
#: License families: label, keyword, and the name as a regular expression over lower-case text.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("mit", "mit", r"(?:mit|x11) licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:2-clause|simplified|freebsd) bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3-clause|new|modified|revised) bsd licen[sc]e"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("cpl", "common public", r"common public licen[sc]e"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "do what the", r"do what the \w+ you want to public licen[sc]e"),
    ("python", "python", r"python software foundation licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e"),
    ("odbl", "open database", r"open (?:data commons )?(?:open )?database licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "noncommercial-no", r"(?:creative commons )?attribution-noncommercial-noderiv\w*"),
    ("cc-by-nc-sa", "noncommercial-share", r"(?:creative commons )?attribution-noncommercial-sharealike"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution-noncommercial"),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution-sharealike"),
    ("cc-by-nd", "noderiv", r"(?:creative commons )?attribution-noderiv\w*"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    # Short names that stand for nothing else.
    ("agpl", "agpl", r"(?:gnu )?agpl" + _VERSION),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl" + _VERSION),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl" + _VERSION),
    ("gpl", "gpl", r"(?:gnu )?gpl" + _VERSION),
    ("apache", "apache", r"apache(?: |-)v?(?:2\.0|1\.1)"),
    ("bsd-2-clause", "bsd", r"(?:bsd(?: |-)2(?: |-)clause|(?:2|two)(?: |-)clause bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd(?: |-)3(?: |-)clause|(?:3|three)(?: |-)clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd(?: |-)4(?: |-)clause|(?:4|four)(?: |-)clause bsd)(?: licen[sc]e)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("mpl", "mpl", r"mpl(?: |-)?v?[12]\.[01]"),
    ("epl", "epl", r"epl(?: |-)?v?[12]\.0"),
    ("cddl", "cddl", r"cddl" + _VERSION),
    ("eupl", "eupl", r"eupl" + _VERSION),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "ofl", r"(?:sil )?ofl(?: |-)?v?1\.[01]"),
    ("odbl", "odbl", r"odbl" + _VERSION),
    ("cc-by-nc-nd", "cc", _CC + r"(?: |-)nc(?: |-)nd" + _VERSION),
    ("cc-by-nc-sa", "cc", _CC + r"(?: |-)nc(?: |-)sa" + _VERSION),
    ("cc-by-nc", "cc", _CC + r"(?: |-)nc(?!(?: |-)(?:nd|sa)\b)" + _VERSION),
    ("cc-by-sa", "cc", _CC + r"(?: |-)sa" + _VERSION),
    ("cc-by-nd", "cc", _CC + r"(?: |-)nd" + _VERSION),
    ("cc-by", "cc", r"(?:cc-by|cc by(?= v?[0-9]))(?!(?: |-)(?:nc|nd|sa)\b)" + _VERSION),
)
#: Names that also stand for other things, and so count only where the text speaks of a license.
SHARED_NAMES = (
    ("mit", "mit", r"(?:mit|x11)(?! press)"),
    ("apache", "apache", r"apache(?:(?: |-)v?[12](?:\.[01])?)?"),
    ("bsd", "bsd", r"bsd(?!(?: |-)[234])"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl" + _VERSION),
    ("epl", "epl", r"epl" + _VERSION),
    ("cpl", "cpl", r"cpl" + _VERSION),
    ("zlib", "zlib", r"zlib"),
    ("ofl", "ofl", r"(?:sil )?ofl" + _VERSION),
    ("unlicense", "unlicense", r"unlicense"),
    ("cc-by", "cc by", r"cc by(?!(?: |-)(?:nc|nd|sa)\b)"),
)
#: SPDX identifiers as they stand after their tag, alone or in an expression.
SPDX = (
    ("mit", r"mit"), ("mit-0", r"mit-0"), ("apache", r"apache-[12]\.[01]"), ("agpl", r"agpl-[13]\.0(?:-only|-or-later|\+)?"),
    ("lgpl", r"lgpl-[23]\.[01](?:-only|-or-later|\+)?"), ("gpl", r"gpl-[123]\.0(?:-only|-or-later|\+)?"),
    ("gfdl", r"gfdl-1\.[123](?:-[a-z-]+)?"), ("0bsd", r"0bsd"), ("bsd-2-clause", r"bsd-2-clause(?:-[a-z]+)?"),
    ("bsd-3-clause", r"bsd-3-clause(?:-[a-z]+)?"), ("bsd-4-clause", r"bsd-4-clause(?:-[a-z]+)?"), ("isc", r"isc"),
    ("mpl", r"mpl-[12]\.[01](?:-no-copyleft-exception)?"), ("epl", r"epl-[12]\.0"), ("cddl", r"cddl-1\.[01]"), ("cpl", r"cpl-1\.0"),
    ("eupl", r"eupl-1\.[012]"), ("artistic", r"artistic-[12]\.0(?:-[a-z0-9]+)?"), ("boost", r"bsl-1\.0"), ("zlib", r"zlib"),
    ("unlicense", r"unlicense"), ("wtfpl", r"wtfpl"), ("python", r"(?:python|psf)-2\.0(?:\.1)?"), ("php", r"php-3\.01?"),
    ("postgresql", r"postgresql"), ("ofl", r"ofl-1\.[01](?:-(?:no-)?rfn)?"), ("odbl", r"odbl-1\.0"), ("cc0", r"cc0-1\.0"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-[1-4]\.[05]"), ("cc-by-nc-sa", r"cc-by-nc-sa-[1-4]\.[05]"), ("cc-by-nc", r"cc-by-nc-[1-4]\.[05]"),
    ("cc-by-sa", r"cc-by-sa-[1-4]\.[05]"), ("cc-by-nd", r"cc-by-nd-[1-4]\.[05]"), ("cc-by", r"cc-by-[1-4]\.[05]"),
)
_GRANT = r"permission is hereby granted, free of charge"
#: Sentences that stand in the text of one license: label, keyword and sentence.
SENTENCES = (
    ("mit", "hereby granted", _GRANT),
    ("boost", "hereby granted", _GRANT + r", to any person or organization obtaining a copy of the software"),
    ("ofl", "hereby granted", _GRANT + r", to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", r"permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted, provided"),
    ("0bsd", "hereby granted", r"permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted(?!,)"),
    ("postgresql", "written agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms,? with or without modification,? are permitted"),
    ("bsd-3-clause", "endorse or promote", r"names? of (?:its|their|the|any) (?:\w+ )?contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("apache", "each contributor", r"each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable"),
    ("gpl", "take away your freedom", r"designed to take away your freedom to share and change"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "held liable", r"without any express or implied warranty\. in no event will the authors be held liable"),
    ("cc0", "public domain", r"dedicated the work to the public domain by waiving all"),
)
#: Ways of naming a license, strongest first: the certainty of each, and the text around the name.
FORMS = (
    (1.0, r"spdx-license-identifier:? {name}"),
    (0.95, r"(?:licensed|released|distributed|available|published) under (?:(?:the|an?) )?(?:terms of (?:the )?)?{name}"),
    (0.9, r"{name},? version \d+(?:\.\d+)*"),
    (0.85, r"(?:subject to|governed by|covered by|see) (?:the )?{name}"),
    (0.8, r"{name} \(?v?\d+(?:\.\d+)*\)?"),
    (0.7, r"(?:the )?{name}"),
    (0.6, r"{name}[sd]?"),
)
#: The same for names that need such words around them.
SHARED_FORMS = (
    FORMS[1],
    (0.9, r"licen[sc]e[\"']?(?: )?[:=](?: )?[\"']?{name}"),
    (0.8, r"{name}(?: |-)licen[sc]ed"),
)
#: White space between two words, or a line break with the comment sign of the next line.
_GAP = r"(?:[ \t\r]*\n[ \t]*(?:[*#;%>]+|//+|--+)[ \t]*|\s+)"
#: What a text must hold for any phrase or rule to apply.
_HINT = (
    r"(?i)(?<![a-z0-9])(?:licen[sc]e|unlicen[sc]e|all\s+rights\s+reserved|creative\s+commons|cc0|attribution-|cc[\s-]+by|[al]?gpl|gfdl"
    r"|apache[\s-]+v?[12]\.|bsd[\s-]+[234]|(?:[234]|two|three|four)[\s-]+clause|0bsd|[me]pl[\s-]?v?[12]|cddl|eupl|wtfpl|ofl[\s-]?v?1|odbl"
    r"|(?:released|distributed|available|published)\s+under|hereby|redistribution|endorse|advertising\s+materials|freedom\s+to|unencumbered"
    r"|written\s+agreement|held\s+liable|public\s+domain)"
)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, pattern and certainty. More certain rules go
    first; within a form the families keep their order, longer names before those they hold."""
    whole = lambda pattern: r"(?<![a-z0-9])" + pattern.replace(" ", _GAP) + r"(?![a-z0-9])"
    tagged = r"(?<![a-z0-9.-]){}(?![a-z0-9]|-[a-z0-9])(?<=spdx-license-identifier:[a-z0-9.+()\x20\t-]{{0,200}})"
    rules = [(label, "spdx-license-identifier", tagged.format(name), 1.0) for label, name in SPDX]
    rules += [(label, keyword, whole(sentence), 0.95) for label, keyword, sentence in SENTENCES]
    for forms, names in ((FORMS, FAMILIES), (SHARED_FORMS, SHARED_NAMES)):
        for sure, form in forms:
            form = form.replace(r"\d+", r"[0-9]+")
            rules += [(label, keyword, whole(form.format(name=name)), sure) for label, keyword, name in names]
    return sorted(rules, key=lambda rule: -rule[3])


def _rules_column() -> Column:
    rows = [
        F.struct(
            F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
            F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"),
        )
        for rank, (label, keyword, pattern, sure) in enumerate(signature_rules())
    ]
    return F.array(*rows)


def _phrase_places(tokens: Column) -> Column:
    """Every place, counted in words, where a phrase's words stand one after the other."""
    found = []
    for phrase, label in PHRASES:
        parts = phrase.split()
        found.append(_places_of(tokens, parts, label))
    return F.concat(*found)


def _places_of(tokens: Column, parts: list[str], label: str) -> Column:
    def at(word: Column, i: Column) -> Column:
        same = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & F.coalesce(F.get(tokens, i + k) == part, F.lit(False))
        return F.when(same, F.struct(i.alias("word"), F.lit(label).alias("label")))

    return F.filter(F.transform(tokens, at), lambda place: place.isNotNull())


def scan_licenses(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add to each row the license mentions of its whole text.

    New columns: ``n_words``; ``phrases``, an array of ``struct<word, label>`` with each place of a
    phrase of ``PHRASES``; ``detections``, an array of ``struct<start, end, rank, label, sure>`` (in
    code points) with the rules' finds, without those inside a find of an earlier rule or inside a
    longer find. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Null text counts as empty: no words and empty arrays. Rows and other columns stay;
    columns of the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = with_computed(
        texts,
        {
            "n_words": F.size(words(whole, NOT_WORD)).cast("long"),
            "_low": F.when(whole.rlike(_HINT), lower_ascii(whole)),
        },
    )
    plain = F.regexp_replace("_low", _GAP, " ")
    out = with_computed(out, {"_tokens": words(F.col("_low"), NOT_WORD), "_plain": plain})
    hits = F.flatten(
        F.transform(
            F.filter(_rules_column(), lambda rule: F.contains("_plain", rule["keyword"])),
            lambda rule: F.transform(
                match_spans(F.col("_low"), rule["pattern"]),
                lambda m: F.struct(m["start"], m["end"], rule["rank"], rule["label"], rule["sure"]),
            ),
        )
    )
    place, found = "array<struct<word:int,label:string>>", "array<struct<start:int,end:int,rank:int,label:string,sure:double>>"
    return with_computed(
        out,
        {
            "phrases": F.coalesce(_phrase_places(F.col("_tokens")), F.array()).cast(place),
            "detections": F.coalesce(outermost(hits), F.array()).cast(found),
        },
    ).drop("_low", "_tokens", "_plain")
