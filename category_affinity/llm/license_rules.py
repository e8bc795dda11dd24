"""Signatures by which the license scan knows a license.

All patterns are matched against a text's words in lower case with one space
between them, so line breaks, comment signs and punctuation make no difference:
"GPL-3.0" reads ``gpl 3 0``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Phrases that always count wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# License identifier, words that must all occur in the text, and how the license is named.
NAMES = """
0bsd              | bsd           | (?:0|zero) ?clause bsd(?: licen[sc]e)?|bsd zero clause(?: licen[sc]e)?
afl-3.0           | academic free | academic free licen[sc]e(?: (?:version |v )?3(?: 0)?)?
agpl-1.0          | affero 1      | affero general public licen[sc]e (?:version |v )?1(?: 0)?
agpl-3.0          | affero        | gnu affero general public licen[sc]e(?: (?:version |v )?3(?: 0)?)?
apache-1.1        | apache 1      | apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-2.0        | apache 2      | apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?
apsl-2.0          | apple public  | apple public source licen[sc]e(?: (?:version |v )?2(?: 0)?)?
artistic-1.0      | artistic 1    | artistic licen[sc]e (?:version |v )?1(?: 0)?
artistic-2.0      | artistic 2    | artistic licen[sc]e (?:version |v )?2(?: 0)?
beerware          | beer          | (?:the )?beer ?ware licen[sc]e|buy me a beer in return
blueoak-1.0.0     | blue oak      | blue oak model licen[sc]e(?: 1 0 0)?
bsd-2-clause      | bsd 2         | (?:simplified |freebsd )?bsd 2 clause(?: licen[sc]e)?|2 clause bsd(?: licen[sc]e)?
bsd-3-clause      | bsd 3         | (?:new |revised |modified )?bsd 3 clause(?: licen[sc]e)?|3 clause bsd(?: licen[sc]e)?
bsd-4-clause      | bsd 4         | (?:original )?bsd 4 clause(?: licen[sc]e)?|4 clause bsd(?: licen[sc]e)?
bsl-1.0           | boost         | boost software licen[sc]e(?: (?:version |v )?1(?: 0)?)?
busl-1.1          | business source | business source licen[sc]e(?: (?:version |v )?1 1)?
cc-by-1.0         | 1 0           | (?:cc by|creative commons attribution)(?: licen[sc]e)? 1 0
cc-by-2.0         | 2 0           | (?:cc by|creative commons attribution)(?: licen[sc]e)? 2 0
cc-by-2.5         | 2 5           | (?:cc by|creative commons attribution)(?: licen[sc]e)? 2 5
cc-by-3.0         | 3 0           | (?:cc by|creative commons attribution)(?: licen[sc]e)? 3 0
cc-by-4.0         | 4 0           | (?:cc by|creative commons attribution)(?: licen[sc]e)? 4 0|creative commons attribution 4 0 international
cc-by-nc-2.0      | 2 0           | (?:cc by nc|creative commons attribution non ?commercial)(?: licen[sc]e)? 2 0
cc-by-nc-3.0      | 3 0           | (?:cc by nc|creative commons attribution non ?commercial)(?: licen[sc]e)? 3 0
cc-by-nc-4.0      | 4 0           | (?:cc by nc|creative commons attribution non ?commercial)(?: licen[sc]e)? 4 0
cc-by-nc-nd-4.0   | 4 0           | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: licen[sc]e)? 4 0
cc-by-nc-sa-3.0   | 3 0           | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: licen[sc]e)? 3 0
cc-by-nc-sa-4.0   | 4 0           | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: licen[sc]e)? 4 0
cc-by-nd-4.0      | 4 0           | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: licen[sc]e)? 4 0
cc-by-sa-2.5      | 2 5           | (?:cc by sa|creative commons attribution share ?alike)(?: licen[sc]e)? 2 5
cc-by-sa-3.0      | 3 0           | (?:cc by sa|creative commons attribution share ?alike)(?: licen[sc]e)? 3 0
cc-by-sa-4.0      | 4 0           | (?:cc by sa|creative commons attribution share ?alike)(?: licen[sc]e)? 4 0
cc0-1.0           | cc0           | cc0(?: 1 0)?(?: universal)?
cddl-1.0          | common distribution | common development and distribution licen[sc]e(?: (?:version |v )?1(?: 0)?)?
cecill-2.1        | cecill        | cecill(?: free software)?(?: licen[sc]e)?(?: (?:agreement )?(?:version |v )?2 1)?
cpl-1.0           | common public | common public licen[sc]e(?: (?:version |v )?1(?: 0)?)?
ecl-2.0           | educational community | educational community licen[sc]e(?: (?:version |v )?2(?: 0)?)?
epl-1.0           | eclipse 1     | eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl-2.0           | eclipse 2     | eclipse public licen[sc]e (?:version |v )?2(?: 0)?
eupl-1.2          | european      | european union public licen[sc]e(?: (?:version |v )?1 2)?
gfdl-1.3          | documentation free | gnu free documentation licen[sc]e(?: (?:version |v )?1(?: [123])?)?
gpl-1.0           | 1             | (?:gnu general public licen[sc]e|gnu gpl|gpl) (?:version |v )?1(?: 0)?
gpl-2.0           | 2             | (?:gnu general public licen[sc]e|gnu gpl|gpl) (?:version |v )?2(?: 0)?
gpl-2.0           | gplv2         | (?:gnu )?gplv2
gpl-3.0           | 3             | (?:gnu general public licen[sc]e|gnu gpl|gpl) (?:version |v )?3(?: 0)?
gpl-3.0           | gplv3         | (?:gnu )?gplv3
hpnd              | historical permission | historical permission notice and disclaimer
isc               | isc           | isc licen[sc]e
lgpl-2.0          | 2             | (?:gnu library general public licen[sc]e|lgpl) (?:version |v )?2(?: 0)?
lgpl-2.1          | 2 1           | (?:gnu lesser general public licen[sc]e|lgpl) (?:version |v )?2 1
lgpl-3.0          | 3             | (?:gnu lesser general public licen[sc]e|lgpl) (?:version |v )?3(?: 0)?
lppl-1.3c         | latex project | latex project public licen[sc]e(?: (?:version |v )?1 3c?)?
mit-0             | mit attribution | mit no attribution(?: licen[sc]e)?
mpl-1.1           | mozilla 1     | mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0           | mozilla 2     | mozilla public licen[sc]e (?:version |v )?2(?: 0)?
ms-pl             | microsoft public | microsoft public licen[sc]e
ms-rl             | microsoft reciprocal | microsoft reciprocal licen[sc]e
mulanpsl-2.0      | mulan         | mulan psl v2|mulan permissive software licen[sc]e
ncsa              | illinois      | university of illinois ncsa open source licen[sc]e
odbl-1.0          | database open | open (?:data commons open )?database licen[sc]e(?: (?:version |v )?1(?: 0)?)?
ofl-1.1           | sil font      | sil open font licen[sc]e(?: (?:version |v )?1 1)?
openssl           | openssl       | openssl licen[sc]e
osl-3.0           | open software | open software licen[sc]e(?: (?:version |v )?3(?: 0)?)?
pddl-1.0          | dedication domain | public domain dedication and licen[sc]e
php-3.01          | php           | php licen[sc]e(?: (?:version |v )?3 01)?
postgresql        | postgresql    | postgresql licen[sc]e
psf-2.0           | python        | (?:python software foundation|psf) licen[sc]e(?: (?:agreement )?(?:version |v )?2)?
sspl-1.0          | server side   | server side public licen[sc]e(?: (?:version |v )?1)?
unlicense         | unlicense     | (?:the )?unlicense
upl-1.0           | universal permissive | universal permissive licen[sc]e(?: (?:version |v )?1(?: 0)?)?
vim               | vim           | vim licen[sc]e
w3c               | w3c           | w3c software (?:notice and (?:document )?)?licen[sc]e
wtfpl             | want public   | do what the (?:fuck|f) you want to public licen[sc]e
x11               | x11           | x11 licen[sc]e|x consortium licen[sc]e
zlib              | zlib          | zlib(?: libpng)? licen[sc]e
zpl-2.1           | zope          | zope public licen[sc]e(?: (?:version |v )?2 1)?
"""

# License, words that must all occur in the text, and wording taken from the license or its usual notice.
WORDINGS = """
mit               | hereby charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit               | substantial   | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0             | hereby deal   | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc               | purpose fee   | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-2-clause      | redistribution source | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause      | endorse       | neither the name of (?:\\S+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause      | advertising   | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0        | compliance express | you may not use this file except in compliance with the license
apache-2.0        | express implied | distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied
apache-2.0        | apache org    | apache org licenses license 2 0
apache-2.0        | contributor patent | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
gpl-2.0-or-later  | redistribute 2 | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later  | redistribute 3 | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later | redistribute lesser | terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | redistribute lesser | terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0-or-later | redistribute affero | terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl               | fitness program | this program is distributed in the hope that it will be useful but without any warranty
gpl               | gnu org       | www gnu org (?:licenses|copyleft) gpl(?: [123] 0)?
gpl               | received program | you should have received a copy of the gnu general public license along with
lgpl              | gnu org       | www gnu org (?:licenses|copyleft) lgpl(?: [23] [01])?
lgpl              | received lesser | you should have received a copy of the gnu lesser general public license along with
agpl              | network affero | notwithstanding any other provision of this license if you modify the program your modified version must prominently offer all users interacting with it remotely
mpl-2.0           | mozilla file  | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0           | mpl distributed | if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1           | mozilla contents | the contents of this file are subject to the mozilla public license version 1 1
epl-2.0           | eclipse accompanying | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v|version) ?2 0
epl-1.0           | eclipse accompanying | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v|version) ?1 0
cddl-1.0          | distribution contents | the contents of this file are subject to the terms of the common development and distribution license
unlicense         | unencumbered  | this is free and unencumbered software released into the public domain
cc0-1.0           | waived rights | (?:has|have) waived all copyright and related or neighbou?ring rights
cc-by             | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa          | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nc          | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd          | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa       | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd       | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc0-1.0           | creativecommons | creativecommons org publicdomain zero 1 0
zlib              | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0           | boost accompanying | distributed under the boost software license version 1 0 see accompanying file
artistic-2.0      | package artistic | this license establishes the terms under which a given free software package may be copied modified distributed
ofl-1.1           | font sil      | this font software is licensed under the sil open font license
postgresql        | documentation agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
wtfpl             | want public   | you just do what the (?:fuck|f) you want to
public-domain     | public domain | (?:is|been|was|released|dedicated|placed) (?:hereby )?(?:in|into|to) the public domain
proprietary       | reserved      | all rights reserved
proprietary       | confidential  | (?:proprietary and confidential|confidential and proprietary)
proprietary       | reproduction  | unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: or (?:copying|reproduction|use|distribution))? (?:of this (?:file|document|work) )?(?:via any medium )?is (?:strictly )?prohibited
"""

_UNDER = (
    r"(?:licen[sc]ed|released|distributed|published|available|provided|covered|shared|offered) "
    r"under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)


@dataclass(frozen=True)
class Rule:
    """One signature.  Of two overlapping finds the one of higher ``priority`` may hide the other."""

    label: str
    kind: str
    priority: int
    certainty: float
    words: frozenset[bytes]
    pattern: re.Pattern[bytes]


def _rule(label: str, kind: str, priority: int, certainty: float, words: str, pattern: str) -> Rule:
    bounded = re.compile(f" (?:{pattern})(?= )".encode())
    return Rule(label, kind, priority, certainty, frozenset(words.encode().split()), bounded)


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def license_rules() -> list[Rule]:
    """Every signature, the strongest first.

    Each named license gives three: its identifier in a machine-readable tag,
    a notice that puts something under it, and its bare name.
    """
    rules = []
    for label in dict.fromkeys(label for label, _, _ in _rows(NAMES)):
        tag = re.sub(r"[^0-9a-z]+", " ", label)
        rules.append(_rule(label, "tag", 5, 1.0, "spdx identifier", f"spdx license identifier {tag}(?: only| or later)?"))
    rules += [_rule(label, "wording", 4, 0.95, words, text) for label, words, text in _rows(WORDINGS)]
    rules += [_rule(label, "notice", 3, 0.9, f"{words} under", f"{_UNDER}(?:{name})") for label, words, name in _rows(NAMES)]
    rules += [_rule(label, "notice", 2, 0.8, f"{text} under", _UNDER + text) for text, label in PHRASES.items()]
    rules += [_rule(label, "name", 1, 0.6, words, name) for label, words, name in _rows(NAMES)]
    return rules + [_rule(label, "phrase", 0, 0.5, text, text) for text, label in PHRASES.items()]
