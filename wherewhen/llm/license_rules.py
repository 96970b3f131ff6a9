"""License detection rules, derived from the public names and texts of the licenses.

Each table row has a label, keywords and a regular expression. Every match must contain one of the comma-separated
keywords as a whole word. Patterns run on normalized text: lowercase words separated by single spaces, with no
punctuation (`v2.0` becomes `v2 0`). In a pattern, `license` also matches `licence`, and `#` is a placeholder for an
optional version prefix (`version`, `ver` or `v`).
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. An unlabeled rule reports no license and only suppresses weaker overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


MENTION, NAME, WORDING, TAG, DENIAL = range(5)
CONFIDENCE = {MENTION: 0.4, NAME: 0.8, WORDING: 0.95, TAG: 1.0, DENIAL: 0.0}

# Exact-phrase rules for the three most common license notices.
BASIC_PHRASE_RULES = (
    Rule("mit", ("mit",), "under the mit license", NAME, CONFIDENCE[NAME]),
    Rule("apache-2", ("apache",), "apache license version 2", NAME, CONFIDENCE[NAME]),
    Rule("cc-by-nc", ("nc",), "cc by nc", NAME, CONFIDENCE[NAME]),
)

PERMISSIVE_NAMES = r"""
mit                 mit                 mit(?: x11| expat)? licensed?
mit                 mit                 (?:licensed|released|distributed) under (?:the )?mit(?! 0| no attribution)
mit                 expat               expat license
mit-0               mit                 mit (?:0 license|no attribution)
x11                 x11,consortium      (?:x11|x consortium) license
apache-1            apache              apache (?:software )?license #1 0
apache-1.1          apache              apache (?:software )?(?:license )?#1 1
apache-2            apache              apache (?:software |public )?license #2(?: 0)?
apache-2            apache              apache #2(?: 0)? licensed?
apache-2            apache              under (?:the )?apache #2(?: 0)?
apache-2            asl                 asl #2 0
0bsd                0bsd,bsd            0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause
bsd-1-clause        bsd                 bsd (?:1|one) clause|(?:1|one) clause bsd
bsd-2-clause        bsd                 bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause        simplified,freebsd  (?:simplified bsd|freebsd) license
bsd-2-clause-patent bsd                 bsd (?:2 clause )?(?:plus )?patent
bsd-3-clause        bsd                 bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause        bsd                 (?:new|modified|revised) bsd license
bsd-3-clause-clear  bsd                 clear bsd license|bsd 3 clause clear
bsd-4-clause        bsd                 bsd (?:4|four) clause|(?:4|four) clause bsd
bsd-4-clause        bsd                 (?:original|old) bsd license
isc                 isc                 isc licensed?
zlib                zlib                zlib(?: libpng)? license
libpng              libpng              libpng license
bsl-1               boost               boost software license
ncsa                ncsa                ncsa (?:open source )?license
postgresql          postgresql          postgresql license
psf-2               python,psf          (?:python software foundation|psf) license
php-3               php                 php license #3(?: 01?)?
zend-2              zend                zend (?:engine )?license
ruby                ruby                ruby (?:s )?license|same terms as ruby
artistic-1          artistic            artistic license #1(?: 0)?
artistic-2          artistic            artistic license #2(?: 0)?
perl                perl                same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
openssl             openssl             openssl license
curl                curl                curl license
icu                 icu                 icu license
unicode             unicode             unicode (?:inc )?license
w3c                 w3c                 w3c (?:software|document)(?: and document)? (?:notice and )?license
afl-2.1             academic            academic free license #2 1
afl-3               academic            academic free license (?:afl )?#3(?: 0)?
ecl-2               educational         educational community license #2(?: 0)?
efl-2               eiffel              eiffel forum license #2(?: 0)?
upl-1               permissive          universal permissive license
blueoak-1           oak                 blue oak model license
mulanpsl-2          mulan               mulan (?:permissive software license|psl) #2
ms-pl               microsoft           microsoft (?:public|permissive) license
zpl-2.1             zope                zope public license (?:zpl )?#2 1
oldap-2.8           openldap            openldap public license
ftl                 freetype            freetype (?:project )?license
ijg                 jpeg                independent jpeg group (?:s )?license
hpnd                historical          historical permission notice and disclaimer
imagemagick         imagemagick         imagemagick license
vim                 vim                 vim license
tcl                 tcl                 tcl(?: tk)? license
json                json                the json license
edl-1               eclipse             eclipse distribution license
wtfpl               wtfpl               wtfpl
beerware            beer,beerware       beer ?ware license
unlicense           unlicense           the unlicense
"""

COPYLEFT_NAMES = r"""
gpl-1               general             general public license (?:gpl )?#1(?: 0)?
gpl-2               general             general public license (?:gpl )?#2(?: 0)?
gpl-3               general             general public license (?:gpl )?#3(?: 0)?
gpl-2               general             version 2 of the gnu general public license
gpl-3               general             version 3 of the gnu general public license
gpl-2               gpl,gpl2,gplv2      (?:gpl #|gplv?)2(?: 0)?
gpl-3               gpl,gpl3,gplv3      (?:gpl #|gplv?)3(?: 0)?
gpl-2-or-later      later               (?:general public license #|gpl #|gplv?)2(?: 0)? or (?:any )?later
gpl-3-or-later      later               (?:general public license #|gpl #|gplv?)3(?: 0)? or (?:any )?later
lgpl-2              library             library general public license #2(?: 0)?
lgpl-2.1            lesser              lesser general public license (?:lgpl )?#2(?: 1)?
lgpl-3              lesser              lesser general public license (?:lgpl )?#3(?: 0)?
lgpl-2              lgpl,lgpl2,lgplv2   (?:lgpl #|lgplv?)2(?: 0)?
lgpl-2.1            lgpl,lgpl2,lgplv2   (?:lgpl #|lgplv?)2 1
lgpl-3              lgpl,lgpl3,lgplv3   (?:lgpl #|lgplv?)3(?: 0)?
lgpl-2.1-or-later   later               (?:lesser general public license #|lgpl #|lgplv?)2(?: 1)? or (?:any )?later
lgpl-3-or-later     later               (?:lesser general public license #|lgpl #|lgplv?)3(?: 0)? or (?:any )?later
agpl-1              affero              affero general public license #1(?: 0)?
agpl-3              affero              affero (?:general public license|gpl) (?:agpl )?#3(?: 0)?
agpl-3              agpl,agpl3,agplv3   (?:agpl #|agplv?)3(?: 0)?
agpl-3-or-later     later               (?:affero general public license #|agpl #|agplv?)3(?: 0)? or (?:any )?later
gfdl-1.1            documentation,gfdl  (?:free documentation license|gfdl) #1 1
gfdl-1.2            documentation,gfdl  (?:free documentation license|gfdl) #1 2
gfdl-1.3            documentation,gfdl  (?:free documentation license|gfdl) #1 3
mpl-1               mozilla,mpl         (?:mozilla public license|mpl) #1 0
mpl-1.1             mozilla,mpl         (?:mozilla public license|mpl) #1 1
mpl-2               mozilla,mpl         (?:mozilla public license|mpl) #2(?: 0)?
npl-1.1             netscape            netscape public license #1 1
epl-1               eclipse,epl         eclipse public license #1(?: 0)?|under (?:the )?epl #1 0
epl-2               eclipse,epl         eclipse public license #2(?: 0)?|under (?:the )?epl #2 0
cpl-1               common              common public license
ipl-1               ibm                 ibm public license
cddl-1              distribution,cddl   (?:common development and distribution license|cddl) #1(?: 0)?
cddl-1.1            distribution,cddl   (?:common development and distribution license|cddl) #1 1
cpal-1              attribution         common public attribution license
eupl-1.1            european,eupl       (?:european union public license|eupl) #1 1
eupl-1.2            european,eupl       (?:european union public license|eupl) #1 2
osl-2.1             software            open software license #2 1
osl-3               software,osl        (?:open software license|osl) #3(?: 0)?
cecill-2            cecill              cecill (?:free software )?(?:license )?(?:agreement )?#2(?: 0)?
cecill-2.1          cecill              cecill (?:free software )?(?:license )?(?:agreement )?#2 1
cecill-b            cecill              cecill b
cecill-c            cecill              cecill c
ms-rl               reciprocal          microsoft reciprocal license
rpl-1.5             reciprocal          reciprocal public license (?:rpl )?#1 5
apsl-2              apple               apple public source license #2(?: 0)?
qpl-1               qpl,q               q public license|qpl #1 0
spl-1               sun                 sun public license
sissl               sun                 sun industry standards source license
lppl-1.3c           latex,lppl          (?:latex project public license|lppl) (?:either )?#1 3c?
sleepycat           sleepycat           sleepycat license
nasa-1.3            nasa                nasa open source agreement
ofl-1.1             font,ofl            open font license|sil ofl
ipa                 ipa                 ipa font license
cern-ohl            cern                cern (?:ohl|open hardware license)
classpath-exception classpath           classpath exception
gcc-exception       gcc                 gcc runtime library exception
llvm-exception      llvm                with llvm exceptions?
"""

CONTENT_NAMES = r"""
cc-by               cc                  cc by
cc-by-sa            cc                  cc by sa
cc-by-nd            cc                  cc by nd
cc-by-nc-sa         nc                  cc by nc sa
cc-by-nc-nd         nc                  cc by nc nd
cc-by               commons             creative commons attribution
cc-by-sa            commons             creative commons attribution share ?alike
cc-by-nd            commons             creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc            commons             creative commons attribution non ?commercial
cc-by-nc-sa         commons             creative commons attribution non ?commercial share ?alike
cc-by-nc-nd         commons             creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by               namensnennung       commons namensnennung
cc-by-sa            namensnennung       commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nd            namensnennung       commons namensnennung keine bearbeitung(?:en)?
cc-by-nc            namensnennung       commons namensnennung nicht ?kommerziell
cc-by-sa            partage             creative commons attribution partage dans les mêmes conditions
cc-by-nc            commerciale         creative commons attribution pas d(?: |’)utilisation commerciale
cc-by               commons             commons (?:reconocimiento|atribución)
cc-by-sa            commons             commons (?:reconocimiento|atribución) compartir ?igual
cc-by-nc            commons             commons (?:reconocimiento|atribución) no ?comercial
cc0-1               cc0,zero            cc0|(?:cc|creative commons) zero
public-domain       domain              public domain (?:mark|dedication)
public-domain       domain              (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain       domain              this (?:work|file|code|software|text|image) is in the public domain
pddl-1              domain,pddl         public domain dedication (?:and )?license|pddl #1 0
odbl-1              database,odbl       open database license|odbl
odc-by-1            commons,odc         open data commons attribution|odc by
cdla-permissive     permissive          (?:community data license agreement|cdla) permissive
cdla-sharing        sharing             (?:community data license agreement|cdla) sharing
c-uda-1             computational       computational use of data agreement
ogl-uk              government          open government license
ogl-canada          canada              open government license canada
etalab-2            ouverte,etalab      license ouverte|etalab (?:open license|2 0)
dl-de               datenlizenz         datenlizenz deutschland
nlod                norwegian           norwegian license for open government data
lal                 art                 free art license|license art libre
opl-1               publication         open publication license
ogl-game            game                open game license
gutenberg           gutenberg           project gutenberg(?: tm)? license
"""

RESTRICTIVE_NAMES = r"""
busl-1.1            business            business source license
sspl-1              server,sspl         server side public license|sspl #1
elastic-2           elastic             elastic license
commons-clause      clause              commons clause
polyform-nc         polyform            polyform non ?commercial
polyform-shield     polyform            polyform shield
polyform-strict     polyform            polyform strict
fsl-1.1             functional          functional source license
prosperity          prosperity          prosperity public license
hippocratic         hippocratic         hippocratic license
openrail            openrail,rail       openrail|open rail (?:m|license)
ms-rsl              microsoft           microsoft reference source license
eula                agreement           end user license agreement
proprietary         proprietary         proprietary and confidential|confidential and proprietary
non-commercial      commercial          for (?:personal (?:and )?)?non commercial (?:use|purposes) only
research-only       research            for (?:academic |non commercial )?research (?:use|purposes) only
no-mining           mining              text and data mining (?:is prohibited|rights (?:are )?reserved)
no-mining           train               may not be used to train (?:\S+ ){0,3}models
"""

LICENSE_URLS = r"""
mit                 opensource          opensource org licenses? mit
isc                 opensource          opensource org licenses? isc
apache-2            apache              apache org licenses license 2 0
bsl-1               boost               boost org license 1 0
unlicense           unlicense           unlicense org
epl-1               eclipse             eclipse org legal epl v10
epl-2               eclipse             eclipse org legal epl 2 0
gfdl-1.3            fdl                 gnu org licenses fdl 1 3
ofl-1.1             sil                 scripts sil org ofl
cc-by               creativecommons     creativecommons org licenses by
cc-by-sa            creativecommons     creativecommons org licenses by sa
cc-by-nd            creativecommons     creativecommons org licenses by nd
cc-by-nc            creativecommons     creativecommons org licenses by nc
cc-by-nc-sa         creativecommons     creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons     creativecommons org licenses by nc nd
cc0-1               creativecommons     creativecommons org publicdomain zero
public-domain       creativecommons     creativecommons org publicdomain mark
odc-by-1            opendatacommons     opendatacommons org licenses by
"""

LICENSE_TEXTS = r"""
mit                 obtaining           is hereby granted free of charge to any person obtaining a copy of this software
bsl-1               organization        granted free of charge to any person or organization obtaining a copy
ofl-1.1             font                to any person obtaining a copy of the font software
0bsd                fee                 this software for any purpose with or without fee is hereby granted
isc                 fee                 this software for any purpose with or without fee is hereby granted provided
bsd-2-clause        redistributions     redistributions in binary form must reproduce
bsd-3-clause        endorse             redistributions in binary form must reproduce (?:\S+ ){1,60}?to endorse
bsd-4-clause        advertising         redistributions in binary (?:\S+ ){1,40}?advertising (?:\S+ ){1,70}?to endorse
zlib                misrepresented      the origin of this software must not be misrepresented
apache-2            asf                 licensed to the apache software foundation asf under one or more
unlicense           unencumbered        this is free and unencumbered software released into the public domain
cc0-1               waived              has waived all copyright and related or neighbou?ring rights
json                evil                the software shall be used for good not evil
beerware            beer                you can buy me a beer in return
fsfap               royalty             are permitted in any medium without royalty provided the copyright notice
openssl             openssl             includes software developed by the openssl project
postgresql          fee                 for any purpose without fee and without a written agreement is hereby granted
mpl-2               mozilla             this source code form is subject to the terms of the mozilla public license
gpl-2               foundation          gnu general public license as published by (?:\S+ ){3}foundation version 2
gpl-3               foundation          gnu general public license as published by (?:\S+ ){3}foundation version 3
gpl-2-or-later      foundation          gnu general public license as published (?:\S+ ){4}foundation either version 2
gpl-3-or-later      foundation          gnu general public license as published (?:\S+ ){4}foundation either version 3
lgpl-2-or-later     library             library general public license as published (?:\S+ ){5}either version 2
lgpl-2.1-or-later   lesser              lesser general public license as published (?:\S+ ){5}either version 2
lgpl-3-or-later     lesser              lesser general public license as published (?:\S+ ){5}either version 3
agpl-3-or-later     affero              affero general public license as published (?:\S+ ){5}either version 3
gutenberg           ebook               this ebook is for the use of anyone anywhere
us-government       government          is a work of the (?:u s|united states) (?:federal )?government
proprietary         unauthorized        unauthorized (?:copying|reproduction) (?:\S+ ){0,8}?is strictly prohibited
proprietary         reproduced          no part of this (?:\S+ ){1,3}may be reproduced
"""

MENTIONS = r"""
gpl                 gnu                 gnu (?:general public license|gpl)
gpl                 gpl                 under the gpl|gpl licensed?
lgpl                general,lgpl        (?:lesser|library) general public license|lgpl
agpl                affero,agpl         affero general public license|agpl
gfdl                documentation,gfdl  gnu free documentation license|gfdl
apache              apache              apache (?:software )?license
bsd                 bsd                 bsd (?:style |like )?licensed?
mit                 mit                 mit (?:style|like) license
mpl                 mozilla             mozilla public license
epl                 eclipse             eclipse public license
eupl                european,eupl       european union public license|eupl
cddl                distribution        common development and distribution license
artistic            artistic            artistic license
lppl                latex               latex project public license
creative-commons    commons             creative commons (?:license|lizenz)|licen(?:ce|cia) creative commons
rights-reserved     reserved            all rights reserved
rights-reserved     vorbehalten         alle rechte vorbehalten
rights-reserved     droits              tous droits r[eéÉ]serv[eéÉ]s
rights-reserved     derechos            todos los derechos reservados|reservados todos los derechos
rights-reserved     direitos            todos os direitos reservados
rights-reserved     riservati           tutti i diritti (?:sono )?riservati
rights-reserved     voorbehouden        alle rechten voorbehouden
"""

# Phrases that mention a license without granting it. Each pattern extends into the license name that follows,
# so that it overlaps and suppresses that match.
DENIALS = r"""
-                   licensed,licenced   (?:not|never|no longer) licensed under (?:the |an? )?(?:gnu )?\S+
-                   released            (?:not|never|no longer) released under (?:the |an? )?(?:gnu )?\S+
-                   distributed         (?:not|never|no longer) distributed under (?:the |an? )?(?:gnu )?\S+
-                   covered             not covered by (?:the |an? )?(?:gnu )?\S+
-                   incompatible        incompatible with (?:the )?(?:gnu )?\S+
-                   domain              (?:not|never) (?:been )?(?:released|placed) in(?:to)? the public domain
"""


def parse_rules(rule_table: str, priority: int) -> list[Rule]:
    """Parse a rule table in the format used above. A label of `-` produces an unlabeled rule."""
    rules = []
    for label, keywords, pattern in (
        line.split(maxsplit=2) for line in rule_table.splitlines() if line
    ):
        pattern = re.sub(r"\blicense", "licen[cs]e", pattern).replace(
            "#", "(?:version |ver |v ?)?"
        )
        rule_label = None if label == "-" else label
        rules.append(
            Rule(
                rule_label,
                tuple(keywords.split(",")),
                pattern,
                priority,
                CONFIDENCE[priority],
            )
        )
    return rules


def _build_spdx_tag_rule(label: str) -> Rule:
    """Build the `SPDX-License-Identifier` rule for a label. Most labels are lowercase SPDX IDs without the `.0`."""
    word_patterns = [
        f"{word}(?: 0)?" if word.isdigit() else word for word in re.split("[-.]", label)
    ]
    return Rule(
        label,
        ("spdx",),
        " ".join(["spdx license identifier", *word_patterns]),
        TAG,
        CONFIDENCE[TAG],
    )


_NAME_RULES = parse_rules(
    PERMISSIVE_NAMES
    + COPYLEFT_NAMES
    + CONTENT_NAMES
    + RESTRICTIVE_NAMES
    + LICENSE_URLS,
    NAME,
)

RULES = (
    *BASIC_PHRASE_RULES,
    *parse_rules(DENIALS, DENIAL),
    *map(_build_spdx_tag_rule, dict.fromkeys(rule.label for rule in _NAME_RULES)),
    *parse_rules(LICENSE_TEXTS, WORDING),
    *_NAME_RULES,
    *parse_rules(MENTIONS, MENTION),
)
