"""License detection rules, defined as regular expressions over normalized text.

Normalization lowercases A to Z and replaces each run of non-alphanumeric ASCII characters with one space, so
"Apache-2.0" becomes "apache 2 0". Patterns match whole words. Each line below has a label, a keyword that appears as a
word in every match, and the pattern. The ``LICENSE`` macro matches both spellings, ``VERSION`` matches an optional "v"
or "version" before a number, and ``...`` matches up to twelve arbitrary words.
"""

from typing import NamedTuple

# Machine-readable SPDX tags and license URLs.
IDENTIFIER_RULES = """
mit             spdx             spdx LICENSE identifier mit
mit-0           spdx             spdx LICENSE identifier mit 0
apache-2        spdx             spdx LICENSE identifier apache 2 0
apache-1.1      spdx             spdx LICENSE identifier apache 1 1
bsd-0           spdx             spdx LICENSE identifier 0bsd
bsd-2           spdx             spdx LICENSE identifier bsd 2 clause
bsd-3           spdx             spdx LICENSE identifier bsd 3 clause
bsd-4           spdx             spdx LICENSE identifier bsd 4 clause
isc             spdx             spdx LICENSE identifier isc
gpl-2           spdx             spdx LICENSE identifier gpl 2 0( only| or later)?
gpl-3           spdx             spdx LICENSE identifier gpl 3 0( only| or later)?
lgpl-2          spdx             spdx LICENSE identifier lgpl 2 0( only| or later)?
lgpl-2.1        spdx             spdx LICENSE identifier lgpl 2 1( only| or later)?
lgpl-3          spdx             spdx LICENSE identifier lgpl 3 0( only| or later)?
agpl-3          spdx             spdx LICENSE identifier agpl 3 0( only| or later)?
gfdl            spdx             spdx LICENSE identifier gfdl 1 [123]
mpl-1.1         spdx             spdx LICENSE identifier mpl 1 1
mpl-2           spdx             spdx LICENSE identifier mpl 2 0
epl-1           spdx             spdx LICENSE identifier epl 1 0
epl-2           spdx             spdx LICENSE identifier epl 2 0
eupl            spdx             spdx LICENSE identifier eupl 1 [012]
cddl            spdx             spdx LICENSE identifier cddl 1 [01]
boost           spdx             spdx LICENSE identifier bsl 1 0
busl            spdx             spdx LICENSE identifier busl 1 1
zlib            spdx             spdx LICENSE identifier zlib
artistic-2      spdx             spdx LICENSE identifier artistic 2 0
ofl             spdx             spdx LICENSE identifier ofl 1 [01]
psf             spdx             spdx LICENSE identifier (psf|python) 2 0
unlicense       spdx             spdx LICENSE identifier unlicense
cc0             spdx             spdx LICENSE identifier cc0 1 0
mit             opensource       opensource org licenses? mit
bsd-2           opensource       opensource org licenses? bsd 2 clause
bsd-3           opensource       opensource org licenses? bsd 3 clause
isc             opensource       opensource org licenses? isc
apache-2        apache           apache org licenses license 2 0
gpl             gnu              gnu org (licenses|copyleft) gpl
gpl-2           gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3           gnu              gnu org licenses gpl 3 0
lgpl            gnu              gnu org (licenses lgpl|copyleft lesser)
lgpl-2.1        gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3          gnu              gnu org licenses lgpl 3 0
agpl-3          gnu              gnu org licenses agpl( 3 0)?
gfdl            gnu              gnu org (licenses|copyleft) fdl
mpl-2           mozilla          mozilla org (en us )?mpl 2 0
epl-1           eclipse          eclipse org legal epl v10
epl-2           eclipse          eclipse org legal epl (2 0|v20)
boost           boost            boost org license 1 0
ofl             sil              scripts sil org ofl
unlicense       unlicense        unlicense org
odbl            opendatacommons  opendatacommons org licenses odbl
odc-by          opendatacommons  opendatacommons org licenses by
pddl            opendatacommons  opendatacommons org licenses pddl
cc-by           creativecommons  creativecommons org licenses by
cc-by-sa        creativecommons  creativecommons org licenses by sa
cc-by-nd        creativecommons  creativecommons org licenses by nd
cc-by-nc        creativecommons  creativecommons org licenses by nc
cc-by-nc-sa     creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd     creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc0             creativecommons  creativecommons org publicdomain zero
public-domain   creativecommons  creativecommons org publicdomain mark
"""

# Excerpts from license texts and standard license notices.
LICENSE_TEXT_RULES = """
mit             hereby           permission is hereby granted free of charge to any person obtaining a copy of this
mit             substantial      notice shall be included in all copies or substantial portions of the software
boost           organization     granted free of charge to any person or organization obtaining a copy of the software
ofl             font             granted free of charge to any person obtaining a copy of the font software
isc             fee              distribute this software for any purpose with or without fee is hereby granted
hpnd            fee              and its documentation for any purpose and without fee is hereby granted
postgresql      agreement        for any purpose without fee and without a written agreement is hereby granted
bsd             redistribution   redistribution and use in source and binary forms with or without modification
bsd-3           endorse          neither the name of ... may be used to endorse or promote products derived
bsd-4           advertising      all advertising materials mentioning features or use of this software must display
zlib            misrepresented   the origin of this software must not be misrepresented
apache-2        asf              licensed to the apache software foundation asf under one or more contributor
apache-2        apache           apache LICENSE version 2 0 january 2004
gpl-2           june             gnu general public LICENSE version 2 june 1991
gpl-3           june             gnu general public LICENSE version 3 29 june 2007
gpl-2           foundation       gnu general public LICENSE as published by the free software foundation ... version 2
gpl-3           foundation       gnu general public LICENSE as published by the free software foundation ... version 3
lgpl-2          library          gnu library general public LICENSE as published by ... version 2
lgpl-2.1        lesser           gnu lesser general public LICENSE as published by ... version 2 1
lgpl-3          lesser           gnu lesser general public LICENSE as published by ... version 3
agpl-3          affero           gnu affero general public LICENSE as published by ... version 3
gfdl            invariant        with no invariant sections (with )?no front cover texts
mpl-2           mozilla          this source code form is subject to the terms of the mozilla public LICENSE( v 2 0)?
mpl-2           mpl              if a copy of the mpl was not distributed with this file
mpl-1.1         mozilla          contents of this file are subject to the mozilla public LICENSE version 1 1
cddl            cddl             include this cddl header in each file
artistic        perl             under the same terms as perl itself
unlicense       unencumbered     free and unencumbered software released into the public domain
cc0             waived           has waived all copyright and related or neighbou?ring rights
beerware        beer             you can buy me a beer in return
json            evil             the software shall be used for good not evil
fsf-permissive  royalty          are permitted in any medium without royalty provided the copyright notice
sqlite-blessing blessing         in place of a legal notice here is a blessing
cc-by           unrestricted     permits unrestricted use distribution and reproduction in any medium provided
proprietary     reproduced       no part of this (publication|book|work|document|website) may be reproduced
proprietary     prohibited       unauthori[sz]ed (copying|use|reproduction|distribution) ... is strictly prohibited
"""

# License names. When a longer name contains a shorter one, such as its unversioned form, the longer match wins.
NAME_RULES = """
mit             mit              (under (the terms of )?the )?mit (x11 |expat )?LICENSE
mit             mit              (licensed|released|distributed|available) under (the )?mit
mit             mit              LICENSE mit|mit licensed
mit             expat            expat LICENSE
mit-0           mit              mit (no attribution( LICENSE)?|0 LICENSE)
x11             x11              x11 LICENSE
apache          apache           apache (software )?LICENSE
apache-1.1      apache           apache (software )?LICENSE VERSION1 1
apache-2        apache           apache (software )?LICENSE VERSION2( 0)?
apache-2        apache           apache VERSION2( 0)? LICENSEd?
apache-2        apache           (LICENSE|under( the)?) apache VERSION2( 0)?
bsd             bsd              bsd (style )?LICENSEd?
bsd-0           bsd              (zero clause bsd|bsd zero clause)( LICENSE)?
bsd-2           bsd              (bsd (2|two) clause|(2|two) clause bsd)( LICENSE)?
bsd-2           simplified       simplified bsd LICENSE
bsd-2           freebsd          freebsd LICENSE
bsd-3           bsd              (bsd (3|three) clause|(3|three) clause bsd)( LICENSE)?
bsd-3           bsd              (new|modified|revised) bsd LICENSE
bsd-4           bsd              (bsd (4|four) clause|(4|four) clause bsd)( LICENSE)?
bsd-4           bsd              original bsd LICENSE
isc             isc              isc LICENSE|LICENSE isc
zlib            zlib             zlib (libpng )?LICENSE
boost           boost            boost software LICENSE
ncsa            ncsa             ncsa open source LICENSE
postgresql      postgresql       postgresql LICENSE
psf             python           python software foundation LICENSE
psf             psf              psf LICENSE
php             php              php LICENSE VERSION3
ruby            ruby             ruby (s )?LICENSE
openssl         openssl          openssl LICENSE
unicode         unicode          unicode (inc )?LICENSE
w3c             w3c              w3c (software|document|software and document) (notice and )?LICENSE
vim             vim              vim LICENSE
upl             permissive       universal permissive LICENSE
afl             academic         academic free LICENSE
ecl             educational      educational community LICENSE
blue-oak        oak              blue oak model LICENSE
mulan           mulan            mulan (psl|permissive software LICENSE)
wtfpl           wtfpl            wtfpl
beerware        beerware         beerware LICENSE
beerware        beer             beer ware LICENSE
unlicense       unlicense        (the|LICENSE) unlicense
gpl             gnu              gnu (general public LICENSE|gpl)
gpl             gpl              gpl LICENSEd?|under (the terms of )?the gpl(?! VERSION[123] )
gpl-1           gnu              gnu general public LICENSE VERSION1
gpl-2           gnu              gnu (general public LICENSE|gpl) VERSION2
gpl-2           gnu              version 2 of the gnu general public LICENSE
gpl-2           gpl              gpl VERSION2( 0)?
gpl-2           gplv2            gplv2
gpl-3           gnu              gnu (general public LICENSE|gpl) VERSION3
gpl-3           gnu              version 3 of the gnu general public LICENSE
gpl-3           gpl              gpl VERSION3( 0)?
gpl-3           gplv3            gplv3
lgpl            gnu              gnu (lesser|library) (general public LICENSE|gpl)
lgpl            lgpl             lgpl
lgpl-2          gnu              gnu library general public LICENSE VERSION2
lgpl-2.1        lesser           gnu lesser (general public LICENSE|gpl) VERSION2 1
lgpl-2.1        lgpl             lgpl VERSION2 1
lgpl-2.1        lgplv2           lgplv2 1
lgpl-3          lesser           gnu lesser (general public LICENSE|gpl) VERSION3
lgpl-3          lgpl             lgpl VERSION3( 0)?
lgpl-3          lgplv3           lgplv3
agpl            affero           (gnu )?affero (general public LICENSE|gpl)
agpl            agpl             agpl
agpl-3          affero           (gnu )?affero (general public LICENSE|gpl) VERSION3
agpl-3          agpl             agpl VERSION3( 0)?
agpl-3          agplv3           agplv3
gfdl            gnu              gnu (free documentation LICENSE|fdl)
gfdl            gfdl             gfdl
mpl             mozilla          mozilla public LICENSE
mpl-1.1         mozilla          mozilla public LICENSE VERSION1 1
mpl-1.1         mpl              mpl VERSION1 1
mpl-2           mozilla          mozilla public LICENSE VERSION2( 0)?
mpl-2           mpl              mpl VERSION2 0
epl             eclipse          eclipse public LICENSE
epl-1           eclipse          eclipse public LICENSE VERSION1( 0)?
epl-2           eclipse          eclipse public LICENSE VERSION2( 0)?
edl             eclipse          eclipse distribution LICENSE
cpl             common           common public LICENSE
cpal            attribution      common public attribution LICENSE
cddl            distribution     common development and distribution LICENSE
cddl            cddl             cddl (VERSION1 [01]|LICENSE)
eupl            european         european union public LICENSE
eupl            eupl             eupl
cecill          cecill           LICENSE cecill( [bc])?|cecill ([bc] )?LICENSE
osl             software         open software LICENSE VERSION[123]
ms-pl           microsoft        microsoft public LICENSE
ms-rl           reciprocal       microsoft reciprocal LICENSE
apsl            apple            apple public source LICENSE
artistic        artistic         perl artistic LICENSE|artistic LICENSE VERSION1
artistic-2      artistic         (perl )?artistic LICENSE VERSION2
lppl            latex            latex project public LICENSE
ofl             font             (sil )?open font LICENSE
sspl            server           server side public LICENSE
busl            business         business source LICENSE
elastic         elastic          elastic LICENSE
commons-clause  commons          commons clause LICENSE condition
polyform        polyform         polyform (noncommercial|shield|strict|perimeter|small business) LICENSE
hippocratic     hippocratic      hippocratic LICENSE
openrail        openrail         openrail( m)?
openrail        rail             open rail( m)? LICENSE
odbl            database         open database LICENSE
odbl            odbl             odbl
odc-by          commons          open data commons attribution LICENSE
pddl            dedication       public domain dedication and LICENSE
cdla            community        community data LICENSE agreement
ogl             government       open government LICENSE
etalab          ouverte          licence ouverte
dl-de           datenlizenz      datenlizenz deutschland
free-art        art              free art LICENSE|licence art libre
cc0             cc0              cc0( 1 0)?( universal)?( public domain dedication)?
cc0             zero             (creative commons|cc) zero
cc-by           cc               cc by ([1-4] [05]|LICENSE)
cc-by           attribution      creative commons attribution
cc-by           namensnennung    creative commons (lizenz )?namensnennung
cc-by           commons          creative commons (atribución|reconocimiento|paternité|attribuzione)
cc-by-sa        cc               cc by sa
cc-by-sa        attribution      (creative commons )?attribution share ?alike
cc-by-sa        namensnennung    (creative commons (lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa        partage          (creative commons )?attribution partage dans les mêmes conditions
cc-by-sa        compartirigual   (creative commons )?(atribución|reconocimiento) compartirigual
cc-by-nd        cc               cc by nd
cc-by-nd        attribution      (creative commons )?attribution no ?deriv(s|atives|ative works)
cc-by-nd        namensnennung    (creative commons (lizenz )?)?namensnennung keine bearbeitung(en)?
cc-by-nc        cc               cc by nc
cc-by-nc        attribution      (creative commons )?attribution non ?commercial
cc-by-nc        namensnennung    (creative commons (lizenz )?)?namensnennung nicht ?kommerziell
cc-by-nc        commerciale      (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nc        nocomercial      (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-nc-sa     cc               cc by nc sa
cc-by-nc-sa     attribution      (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-sa     nocomercial      (creative commons )?(atribución|reconocimiento) nocomercial compartirigual
cc-by-nc-nd     cc               cc by nc nd
cc-by-nc-nd     attribution      (creative commons )?attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-nd     nocomercial      (creative commons )?(atribución|reconocimiento) nocomercial sin(obra)?derivadas?
"""

# Rights statements that do not name a specific license.
HINT_RULES = """
cc              commons          (licensed |released )?under (a|the) creative commons
cc              commons          creative commons (LICENSE|lizenz)|(licence|licencia|licenza) creative commons
public-domain   domain           (released|dedicated|placed) (in|into|to) the public domain
public-domain   domain           this (work|file|code|software|image|text) is in the public domain
public-domain   gemeinfrei       (ist|sind) gemeinfrei
rights-reserved reserved         all rights reserved
rights-reserved vorbehalten      alle rechte vorbehalten
rights-reserved réservés         tous droits réservés
rights-reserved reservados       todos (los derechos|os direitos) reservados
rights-reserved riservati        tutti i diritti (sono )?riservati
rights-reserved voorbehouden     alle rechten voorbehouden
proprietary     proprietary      proprietary and confidential|confidential and proprietary
proprietary     agreement        end user LICENSE agreement
proprietary     written          not be (copied|reproduced|redistributed) ... without ... written (permission|consent)
non-commercial  commercial       for (personal (and )?)?non commercial (use|purposes) only
non-commercial  noncommercial    for (personal (and )?)?noncommercial (use|purposes) only
non-commercial  commercial       not for commercial use|commercial use is (prohibited|not permitted)
research-only   research         for (academic |non commercial )?research (use|purposes) only
no-training     train            not be used to train (ai|artificial intelligence|machine learning|language models)
no-training     mining           rights (are reserved )?(including those )?for text and data mining
"""

PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(v ?|version )?",
    "... ": "([^ ]+ ){0,12}?",
}


class Rule(NamedTuple):
    """A rule whose ``pattern`` runs only on texts containing ``keyword``. On overlap, the higher ``priority`` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(rule_table: str, priority: int, confidence: float) -> list[Rule]:
    """Expand the macros in a rule table and parse each line into a ``Rule``, preserving order."""
    for macro, pattern in PATTERN_MACROS.items():
        rule_table = rule_table.replace(macro, pattern)
    return [
        Rule(*line.split(maxsplit=2), priority, confidence)
        for line in rule_table.strip().splitlines()
    ]


RULES = (
    *parse_rules(IDENTIFIER_RULES, priority=4, confidence=1.0),
    *parse_rules(LICENSE_TEXT_RULES, priority=3, confidence=0.95),
    *parse_rules(NAME_RULES, priority=2, confidence=0.85),
    *parse_rules(HINT_RULES, priority=1, confidence=0.5),
)
