"""Recognise licences by their sentences.

Every sentence of a text is normalised and looked up in a list of sentences
that occur in licence texts and notices. The identifiers found, in order, are
matched against rules; a rule is a sequence of identifiers with no other known
sentence between them. Built-in expressions only, no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.llm.common import whole_row


def creative_commons(short: str, name: str) -> list[str]:
    """Notices of a Creative Commons licence, version 4.0."""
    return [f"licensed under cc {short} 4 0", f"this work is licensed under cc {short} 4 0",
            *(f"this work is licensed under {the} creative commons {name} 4 0 international license" for the in ("a", "the"))]


def gnu_notices() -> dict[str, list[str]]:
    """Notices of the GNU licences. Behind a semicolon, the version is a sentence of its own."""
    found: dict[str, list[str]] = {}
    terms, by = "you can redistribute it and or modify it under the terms of", "as published by the free software foundation"
    for short, name, versions in (
            ("gpl", "general public license", ["2", "3"]), ("lgpl", "lesser general public license", ["2", "2.1", "3"]),
            ("lgpl", "library general public license", ["2"]), ("agpl", "affero general public license", ["3"])):
        found.setdefault(f"{short}-terms", []).append(f"{terms} the gnu {name} {by}")
        for version in versions:
            v = version.replace(".", " ")
            of = [f"either version {v} of the license or at your option any later version", f"version {v} of the license"]
            found[f"gnu-version-{version}"] = of
            found.setdefault(f"{short}{version}-notice", []).extend([
                *(f"{start} under the gnu {name} version {v}" for start in ("this work is licensed", "licensed", "released")),
                *(f"{terms} the gnu {name} {by} {x}" for x in (*of, f"version {v}")),
                f"{terms} the gnu {name} version {v} {by}", f"{terms} version {v} of the gnu {name} {by}"])
    found["lgpl3-notice"].append(
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the "
        "gnu general public license supplemented by the additional permissions listed below")
    return found


#: Licences as short notices call them, after "licensed under the" and the like.
SPOKEN = {
    "Apache-2.0": ["apache 2 0 license", "apache license 2 0", "apache license v2 0", "apache 2 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "boost software license"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license v2 0", "eclipse public license version 2 0"],
    "ISC": ["isc license"],
    "MIT": ["mit license"],
    "MPL-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license"],
}


def spoken_notices() -> dict[str, list[str]]:
    starts = ["licensed", "released", "distributed", "available", *(
        f"this {what} is {how}" for what in ("project", "software", "library", "code") for how in ("licensed", "released"))]
    return {f"says-{name}": [f"{start} under the {said}" for start in starts for said in names]
            for name, names in SPOKEN.items()}


def gnu(short: str, version: str) -> list[list[str]]:
    """The sentence sequences of a GNU licence."""
    return [[f"{short}{version}-notice"], [f"{short}-terms", f"gnu-version-{version}"]]


#: Sentence identifiers and the sentences they stand for, as ``sentence_ids`` cuts them: lower case, runs of other
#: characters as one space.
SENTENCES = {
    "rights": ["all rights reserved"],
    "mit-name": ["the mit license", "mit license", "the mit license mit"],
    "mit-notice": ["released under the mit license", "licensed under the mit license",
                   "this project is licensed under the mit license", "distributed under the mit license"],
    "permission": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                   "associated documentation files the software to deal in the software without restriction "
                   "including without limitation the rights to use copy modify merge publish distribute sublicense "
                   "and or sell copies of the software and to permit persons to whom the software is furnished to "
                   "do so subject to the following conditions"],
    "keep-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                    "substantial portions of the software"],
    "apache-notice": ["licensed under the apache license version 2 0", "released under the apache license version 2 0",
                      "licensed under the apache license version 2 0 the license",
                      "distributed under the apache license version 2 0"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the "
                        "following acknowledgement",
                        "all advertising materials mentioning features or use of this software must display the "
                        "following acknowledgment"],
    "bsd-names": [f"{who} be used to endorse or promote products derived from this software without specific prior "
                  "written permission" for who in (
                      "nor the names of its contributors may", "nor the names of their contributors may",
                      "nor the names of the contributors may", "nor the names of any contributors may",
                      "nor the names of contributors may", "nor the names of other contributors may",
                      "the name of the author may not", "the names of the authors may not")],
    "isc-grant": [f"permission to use copy modify {and_} distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies" for and_ in ("and", "and or")],
    # the sentence ends behind "v." of "v. 2.0"; earlier versions have other notices
    "mpl-notice": ["this source code form is subject to the terms of the mozilla public license v",
                   "this source code form is subject to the terms of the mozilla public license v 2 0",
                   "this source code form is subject to the terms of the mozilla public license version 2 0"],
    "cc-by": creative_commons("by", "attribution"),
    "cc-by-sa": creative_commons("by sa", "attribution sharealike"),
    "cc-by-nc": creative_commons("by nc", "attribution noncommercial"),
    "cc-by-sa-3": [f"this work is licensed under {the} creative commons attribution sharealike 3 0 unported license"
                   for the in ("a", "the")],
    "apache-title": ["apache license"],
    "apache-version": ["version 2 0 january 2004"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications "
                   "and to alter it and redistribute it freely subject to the following restrictions"],
    "boost-grant": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license the software to use reproduce display "
                    "distribute execute and transmit the software and to prepare derivative works of the software and to "
                    "permit third parties to whom the software is furnished to do so all subject to the following"],
    "eclipse-notice": ["this program and the accompanying materials are made available under the terms of the eclipse public "
                       f"license {v} which is available at {url} eclipse org legal epl {end}"
                       for v in ("2 0", "v 2 0", "v2 0") for url in ("https www", "http www") for end in ("2 0", "v20 html")],
    "spdx": ["spdx license identifier"],
    "cc0": ["licensed under cc0 1 0", "released under the cc0 license"],
    **gnu_notices(),
}
_listed = {s for all_ in SENTENCES.values() for s in all_}
SENTENCES |= {i: [s for s in all_ if s not in _listed] for i, all_ in spoken_notices().items()}
#: Licences and the sentence sequences that show them.
RULES = {
    "AGPL-3.0": gnu("agpl", "3"),
    "Apache-2.0": [["apache-notice"], ["apache-notice", "apache-comply"], ["apache-title", "apache-version"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]],
    "BSL-1.0": [["boost-grant"]],
    "CC-BY-4.0": [["cc-by"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC-BY-SA-3.0": [["cc-by-sa-3"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC0-1.0": [["cc0"]],
    "EPL-2.0": [["eclipse-notice"]],
    "GPL-2.0": gnu("gpl", "2"),
    "GPL-3.0": gnu("gpl", "3"),
    "ISC": [["isc-grant"]],
    "LGPL-2.0": gnu("lgpl", "2"),
    "LGPL-2.1": gnu("lgpl", "2.1"),
    "LGPL-3.0": gnu("lgpl", "3"),
    "MIT": [["mit-notice"], ["permission", "keep-notice"], ["mit-name", "permission", "keep-notice"]],
    "MPL-2.0": [["mpl-notice"]],
    "Unlicense": [["unlicense"]],
    "Zlib": [["zlib-grant"]],
    "all-rights-reserved": [["rights"]],
}
for _name in SPOKEN:
    RULES[_name].append([f"says-{_name}"])
# a file's licence tag: its name behind "SPDX-License-Identifier:"
for _name in [n for n in RULES if n != "all-rights-reserved"]:
    _tag = _name.lower().replace("-", " ").replace(".", " ")
    SENTENCES[f"tag-{_name}"] = [f"{_tag}{which}" for which in ("", " only", " or later")]
    RULES[_name].append(["spdx", f"tag-{_name}"])
#: Every rule has a sentence that holds one of these, so a text without them has no licence.
SIGNS = "(?i)licen[sc]e|unencumbered|rights reserved|redistribution|permission|advertising materials"
#: The part of a sentence that names a copyright holder.
HOLDER = "^.*neither the names? of .*(?=nor the names? of )"


def sentence_ids(text: Column) -> Column:
    """Three lists with the identifiers of the known sentences of ``text``, in order.

    Sentences end at ``. ! ? : ;`` before a blank or the end. In the first list
    they also end at line breaks and at dashes between blanks (titles, short notices); in the second, at
    lines without letters and digits (wrapped sentences below a title or a
    copyright line); in the third, all line breaks are blanks.
    """
    known = F.create_map(*map(F.lit, chain.from_iterable((s, i) for i, all_ in SENTENCES.items() for s in all_)))

    def read(parts: Column) -> Column:
        norm = F.transform(parts, lambda s: F.regexp_replace(
            F.trim(F.regexp_replace(F.lower(s), "[^\\p{L}\\p{N}]+", " ")), HOLDER, ""))
        return F.filter(F.transform(norm, lambda s: F.try_element_at(known, s)), lambda i: i.isNotNull())

    end = "[.!?:;]+(?=\\s|$)"
    return F.array(*(read(F.split(text, e)) for e in (f"{end}|\\n|\\s[-\u2013\u2014]+\\s", f"{end}|\\n[^\\p{{L}}\\p{{N}}\\n]*(?=\\n)", end)))


def shows(chain: Column, name: str, seq: list[str]) -> Column:
    """Whether ``chain`` has the sequence, not going on as a longer one of another licence than ``name``."""
    longer = [s[len(seq)] for other, rules in RULES.items() if other != name for s in rules
              if len(s) > len(seq) and s[:len(seq)] == seq]
    own = "\n" + "\n".join(seq) + "\n"
    return chain.rlike(f"{own}(?!(?:{'|'.join(longer)})\n)") if longer else F.contains(chain, F.lit(own))


def find_licences(docs: DataFrame) -> DataFrame:
    """Every document with the licences it names.

    Returns ``row`` (the whole input row), ``sentences`` (identifiers in text
    order, once for each way of cutting) and ``licences`` (sorted names, each
    once). A null or empty text, or one without a known sentence, has empty
    lists.
    """
    ids = F.when(F.col("text").rlike(SIGNS), sentence_ids(F.col("text"))).otherwise(
        F.array().cast("array<array<string>>"))
    readings = F.transform("sentences", lambda r: F.concat(F.lit("\n"), F.array_join(r, "\n"), F.lit("\n")))
    names = F.array_compact(F.array(*(
        F.when(F.greatest(F.lit(False), *(shows(F.col("chain"), name, seq) for seq in rules)), F.lit(name))
        for name, rules in sorted(RULES.items()))))
    return (docs.select(whole_row(docs), ids.alias("sentences"))
            .withColumn("chain", F.array_join(readings, "\n")).select("row", "sentences", names.alias("licences")))
