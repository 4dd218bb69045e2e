"""Licences stated in documents, recognised sentence by sentence.

Sentences are normalised (lower case, letters and digits only) and looked up
among known licence sentences.  The numbers of the sentences found, in text
order, are then matched against rules: a rule is a run of sentence numbers.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution")


def _gnu_notices():
    for name, title, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                 ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
        for work in ("program", "library", "software", "file"):
            yield name, [f"This {work} is free software: you can redistribute it and/or modify it under the terms of "
                         f"the GNU {title}General Public License as published by the Free Software Foundation, either "
                         f"version {version} of the License, or (at your option) any later version"]


#: Licence and the sentences that state it, in order.
RULES = (
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions: The above copyright notice and this permission notice shall be "
             "included in all copies or substantial portions of the Software"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License",
                    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    ("GPL-3.0", ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version",
                 "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                 "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0"]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                      "License"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                 "If a copy of the MPL was not distributed with this file, You can obtain one at "
                 "http://mozilla.org/MPL/2.0/"]),
    ("all-rights-reserved", ["All rights reserved"]),
    # Sentences that only the standard text or notice of a licence has.
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"]),
    ("BSD-2-Clause", [_BINARY, "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
                               "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
                               "DISCLAIMED"]),
    ("BSD-3-Clause", [_BINARY, "nor the names of its contributors may be used to endorse or promote products derived "
                               "from this software without specific prior written permission"]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all "
             "copies"]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all "
             "copies"]),
    *_gnu_notices(),
    ("GPL-2.0", ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"]),
    ("GPL-3.0", ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"]),
    ("LGPL-2.1", ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"]),
    ("LGPL-3.0", ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"]),
    ("AGPL-3.0", ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"]),
    ("CC0-1.0", ["CC0 1.0 Universal"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003"]),
    ("EPL-2.0", ["Eclipse Public License - v 2.0"]),
)
#: A sentence ends at ., ! or ? before white space, or at a line that is empty but for comment marks; single line
#: breaks only wrap it.
_END = r"[.!?]\s+|\n[\s#*/;=-]*\n"
#: Holders' names, which differ between copies of a licence, at the start of a normalised sentence.
_HOLDER = "^(?:neither the names? of .* (?=nor the names of )|this software is provided by (?:.* )?(?=as is ))"


def normalised(sentence: str) -> str:
    return re.sub(_HOLDER, "", re.sub("[^a-z0-9]+", " ", sentence.lower()).strip())


def _parts(text: str) -> list[str]:
    return [s for s in map(normalised, re.split(_END, text)) if s]


def stated_licenses(text: Column, rules=RULES) -> Column:
    """Sorted names of the licences that ``text`` states; empty for NULL and empty texts.

    A one-sentence statement also counts on a line of its own inside running text.
    """
    runs = [(name, [part for s in sentences for part in _parts(s)]) for name, sentences in rules]
    ids = {s: i for i, s in enumerate(dict.fromkeys(chain.from_iterable(run for _, run in runs)))}
    known = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])

    def matched(pattern: str) -> Column:
        clean = F.transform(F.split(text, pattern), lambda s: F.regexp_replace(
            F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")), _HOLDER, ""))
        found = F.filter(F.transform(clean, lambda s: known[s]), lambda i: i.isNotNull())
        sequence = F.concat(F.lit(","), F.array_join(found.cast("array<string>"), ",,"), F.lit(","))
        return F.transform(F.array(sequence), lambda seq: F.array_compact(F.array(*[
            F.when(seq.contains(",," .join(["", *[str(ids[s]) for s in run], ""])[1:-1]), F.lit(name))
            for name, run in runs])))[0]

    both = F.array_sort(F.array_union(matched(_END), matched(r"[.!?]\s+|\n")))
    return F.when(F.coalesce(text, F.lit("")) != "", both).otherwise(F.array().cast("array<string>"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences its text states."""
    return read_table(spark, tables_dir, "documents").select("doc_id", stated_licenses(F.col("text")).alias("licenses"))
