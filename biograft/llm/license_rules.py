"""Regex rules for detecting licenses and rights statements, ordered by priority.

A signature is a regular expression over whole words. Text is lowercased and split on ASCII
punctuation, so ``Apache-2.0`` becomes ``apache 2 0``. A space separates words and ``_`` matches any
single word. The uppercase word is the prefilter keyword: the rule only runs on texts that contain it.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule for ``label``. On overlap, the higher ``priority`` match is kept with its ``confidence``."""

    label: str
    signature: str
    priority: int
    confidence: float

    @property
    def keyword(self) -> str:
        """The prefilter keyword that a text must contain for the signature to match."""
        keywords = re.findall(r"[A-Z0-9]*[A-Z][A-Z0-9]*", self.signature)
        if len(keywords) != 1:
            raise ValueError(
                f"A signature needs exactly one word in capitals: {self.signature}"
            )
        return keywords[0].lower()


_LICENSE = "licen[sc]e"
_LICENSED_UNDER = f"(?:{_LICENSE}d|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_VERSION_PREFIX = "(?:version |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# SPDX identifiers, which also serve as labels.
_SPDX_IDS = """0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0
    BUSL-1.1 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 OFL-1.1
    Unlicense WTFPL Zlib""".lower().split()
_TAGS = [
    (label, f"SPDX license identifier {re.sub('[-.]', ' ', label)}")
    for label in _SPDX_IDS
]

# Excerpts from the license texts.
_TEXTS = [
    (
        "mit",
        "permission is HEREBY granted free of charge to any person obtaining a copy of this software",
    ),
    ("mit", "shall be included in all copies or substantial PORTIONS of the software"),
    (
        "ofl-1.1",
        "permission is HEREBY granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "bsl-1.0",
        "permission is HEREBY granted free of charge to any person or organization obtaining a copy",
    ),
    ("unicode", "obtaining a copy of the UNICODE data files"),
    (
        "isc",
        "distribute this software for any purpose with or without fee is HEREBY granted provided that",
    ),
    (
        "0bsd",
        "distribute this software for any purpose with or without fee is HEREBY granted",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is HEREBY granted",
    ),
    (
        "hpnd",
        "and its documentation for any purpose (?:and without fee )?is HEREBY granted",
    ),
    (
        "bsd",
        "REDISTRIBUTION and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "may (?:not )?be used to ENDORSE or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials MENTIONING features or use of this software must display",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation ASF under one or more contributor license agreements",
    ),
    ("apache-2.0", "APACHE license version 2 0 january 2004"),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the MOZILLA public license v 2 0",
    ),
    (
        "mpl-1.1",
        "the contents of this file are subject to the MOZILLA public license version 1 1",
    ),
    (
        "unlicense",
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be MISREPRESENTED"),
    ("json", "the software shall be used for good not EVIL"),
    ("beerware", "you think this stuff is worth it you can buy me a BEER in return"),
    ("blessing", "in place of a legal notice here is a BLESSING"),
    ("openssl", "this product includes software developed by the OPENSSL project"),
    (
        "fsfap",
        "with or without modification are permitted in any medium without ROYALTY",
    ),
    ("cc0", "ha(?:s|ve) WAIVED all copyright and related or neighbou?ring rights"),
    ("gfdl", "with no INVARIANT sections no front cover texts and no back cover texts"),
    (
        "gpl-3.0",
        f"the gnu {_GPL} is a free COPYLEFT license for software and other kinds of works",
    ),
    ("gutenberg", "this EBOOK is for the use of anyone anywhere"),
    (
        "public-domain",
        "identified as being free of known RESTRICTIONS under copyright law",
    ),
]

# License URLs.
_LINKS = [
    ("cc-by-nc-nd", "CREATIVECOMMONS org licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "CREATIVECOMMONS org licenses by nc sa"),
    ("cc-by-nc", "CREATIVECOMMONS org licenses by nc"),
    ("cc-by-nd", "CREATIVECOMMONS org licenses by nd"),
    ("cc-by-sa", "CREATIVECOMMONS org licenses by sa"),
    ("cc-by", "CREATIVECOMMONS org licenses by"),
    ("cc0", "CREATIVECOMMONS org publicdomain zero"),
    (
        "public-domain",
        "CREATIVECOMMONS org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "APACHE org licenses license 2 0"),
    ("apache-1.1", "APACHE org licenses license 1 1"),
    ("agpl-3.0", "GNU org licenses agpl"),
    ("lgpl-2.1", "GNU org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "GNU org licenses lgpl 3 0"),
    ("lgpl", "GNU org (?:licenses lgpl|copyleft lesser)"),
    ("gpl-2.0", "GNU org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "GNU org licenses gpl 3 0"),
    ("gpl", "GNU org (?:licenses|copyleft) gpl"),
    ("gfdl", "GNU org (?:licenses|copyleft) fdl"),
    ("mit", "OPENSOURCE org licenses? mit"),
    ("isc", "OPENSOURCE org licenses? isc"),
    ("bsd-2-clause", "OPENSOURCE org licenses? bsd 2 clause"),
    ("bsd-3-clause", "OPENSOURCE org licenses? bsd 3 clause"),
    ("mpl-2.0", "MOZILLA org (?:en us )?mpl 2 0"),
    ("epl-1.0", "ECLIPSE org legal epl v10"),
    ("epl-2.0", "ECLIPSE org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "BOOST org license 1 0"),
    ("unlicense", "UNLICENSE org"),
    ("wtfpl", "WTFPL net"),
    ("ofl-1.1", "scripts sil org OFL"),
    ("odbl", "OPENDATACOMMONS org licenses odbl"),
    ("odc-by", "OPENDATACOMMONS org licenses by"),
    ("pddl", "OPENDATACOMMONS org licenses pddl"),
    ("ogl-uk", "NATIONALARCHIVES gov uk doc open government licence"),
    ("lppl", "latex project org LPPL"),
    ("php", "PHP net license"),
]

# License names that identify a specific version or variant.
_EXACT_NAMES = [
    ("agpl-3.0", f"(?:gnu )?AFFERO {_GPL}{_FSF} {_VERSION_PREFIX}3"),
    ("agpl-3.0", f"(?:gnu )?AGPL {_VERSION_PREFIX}3"),
    ("agpl-3.0", "AGPLV3"),
    ("lgpl-3.0", f"(?:gnu )?LESSER {_GPL}{_FSF} {_VERSION_PREFIX}3"),
    ("lgpl-3.0", f"(?:gnu )?LGPL {_VERSION_PREFIX}3"),
    ("lgpl-3.0", "LGPLV3"),
    ("lgpl-2.1", f"(?:gnu )?LESSER {_GPL}{_FSF} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", f"(?:gnu )?LGPL {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "LGPLV2 1"),
    ("lgpl-2.0", f"GNU library {_GPL}{_FSF} {_VERSION_PREFIX}2"),
    ("gpl-3.0", f"(?:gnu )?GENERAL public {_LICENSE}{_FSF} {_VERSION_PREFIX}3"),
    ("gpl-3.0", f"(?:gnu )?GPL {_VERSION_PREFIX}3"),
    ("gpl-3.0", "GPLV3"),
    ("gpl-2.0", f"(?:gnu )?GENERAL public {_LICENSE}{_FSF} {_VERSION_PREFIX}2"),
    ("gpl-2.0", f"(?:gnu )?GPL {_VERSION_PREFIX}2"),
    ("gpl-2.0", "GPLV2"),
    ("gpl-1.0", f"(?:gnu )?GENERAL public {_LICENSE}{_FSF} version 1"),
    ("gfdl-1.3", f"GNU free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", f"GNU free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("apache-2.0", f"APACHE (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", f"{_LICENSED_UNDER}APACHE {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", f"APACHE {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", f"APACHE (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mit-0", "MIT no attribution"),
    ("mit", f"{_LICENSED_UNDER}MIT(?: {_LICENSE})?"),
    ("mit", f"the MIT {_LICENSE} mit"),
    ("bsd-2-clause", "BSD (?:2|two) clause"),
    ("bsd-2-clause", "(?:2 clause|two clause|simplified) BSD(?: licen[sc]e)?"),
    ("bsd-2-clause", f"FREEBSD {_LICENSE}"),
    ("bsd-3-clause-clear", "BSD 3 clause clear"),
    ("bsd-3-clause", "BSD (?:3|three) clause"),
    ("bsd-3-clause", "(?:3|three) clause BSD(?: licen[sc]e)?"),
    ("bsd-3-clause", f"(?:new|modified|revised) BSD {_LICENSE}"),
    ("bsd-4-clause", "BSD (?:4|four) clause"),
    ("bsd-4-clause", f"(?:4 clause|four clause|original) BSD {_LICENSE}"),
    ("0bsd", "BSD zero clause"),
    ("mpl-2.0", f"MOZILLA public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", f"MPL {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"MOZILLA public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-1.1", f"MPL {_VERSION_PREFIX}1 1"),
    ("epl-2.0", f"ECLIPSE public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", f"ECLIPSE public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", f"EUPL {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", f"EUPL {_VERSION_PREFIX}1 1"),
    ("cddl-1.1", f"CDDL {_VERSION_PREFIX}1 1"),
    ("cddl-1.0", f"CDDL {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", f"ARTISTIC {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0", f"ARTISTIC {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-1.0", "under the same terms as PERL itself"),
    ("afl-3.0", f"ACADEMIC free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("osl-3.0", f"open SOFTWARE {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("ecl-2.0", f"EDUCATIONAL community {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("ofl-1.1", f"(?:sil )?open FONT {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("bsl-1.0", f"BOOST software {_LICENSE}"),
    ("busl-1.1", f"BUSINESS source {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("elastic-2.0", f"ELASTIC {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("cecill-b", "CECILL b"),
    ("cecill-c", "CECILL c"),
    (
        "mulanpsl-2.0",
        f"MULAN (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cdla-permissive", "CDLA permissive"),
    ("cdla-sharing", "CDLA sharing"),
    ("polyform-noncommercial", f"POLYFORM {_NC}"),
    ("polyform-small-business", "POLYFORM small business"),
    ("dl-de-by", "DATENLIZENZ deutschland (?:_ )?namensnennung"),
    ("dl-de-zero", "DATENLIZENZ deutschland (?:_ )?zero"),
    ("ogl-canada", f"open GOVERNMENT {_LICENSE} (?:_ )?canada"),
    ("ogl-uk", f"open GOVERNMENT {_LICENSE} {_VERSION_PREFIX}[123] 0"),
    ("cc-by-nc-nd", f"CC by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"CC by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"CC by nc{_CC_VERSION}"),
    ("cc-by-nd", f"CC by nd{_CC_VERSION}"),
    ("cc-by-sa", f"CC by sa{_CC_VERSION}"),
    ("cc-by", "CC by [1-4] [05]"),
    ("cc-by-nc-nd", f"(?:creative commons )?ATTRIBUTION {_NC} {_ND}"),
    ("cc-by-nc-sa", f"(?:creative commons )?ATTRIBUTION {_NC} {_SA}"),
    ("cc-by-nc", f"(?:creative commons )?ATTRIBUTION {_NC}"),
    ("cc-by-nd", f"(?:creative commons )?ATTRIBUTION {_ND}"),
    ("cc-by-sa", f"(?:creative commons )?ATTRIBUTION {_SA}"),
    ("cc-by", "creative commons ATTRIBUTION"),
    (
        "cc-by-nc-nd",
        "(?:creative commons )?NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "(?:creative commons )?NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "(?:creative commons )?NAMENSNENNUNG nicht ?kommerziell"),
    ("cc-by-nd", "(?:creative commons )?NAMENSNENNUNG keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "(?:creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "creative commons NAMENSNENNUNG"),
    (
        "cc-by-nc-nd",
        "(?:creative commons )?ATTRIBUTION pas d(?: |’)utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "(?:creative commons )?ATTRIBUTION pas d(?: |’)utilisation commerciale partage dans les",
    ),
    (
        "cc-by-nc",
        "(?:creative commons )?ATTRIBUTION pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-nd", "(?:creative commons )?ATTRIBUTION pas de modification"),
    ("cc-by-sa", "(?:creative commons )?ATTRIBUTION partage dans les mêmes conditions"),
    (
        "cc-by-nc-nd",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial SINDERIVADAS",
    ),
    (
        "cc-by-nc-sa",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial COMPARTIRIGUAL",
    ),
    ("cc-by-nc", "(?:creative commons )?(?:atribución|reconocimiento) NOCOMERCIAL"),
    ("cc-by-nd", "(?:creative commons )?(?:atribución|reconocimiento) SINDERIVADAS"),
    ("cc-by-sa", "(?:creative commons )?(?:atribución|reconocimiento) COMPARTIRIGUAL"),
    ("cc-by", "creative COMMONS (?:atribución|reconocimiento)"),
    ("cc0", "CC0 (?:1 0|licen[sc]e|public domain)"),
    ("cc0", "creative COMMONS (?:zero|cc0|public domain dedication)"),
]

# Unversioned license names and license families.
_NAMES = [
    ("agpl", f"(?:gnu )?AFFERO (?:{_GPL}|gpl)"),
    ("agpl", "AGPL"),
    ("lgpl", f"(?:gnu )?(?:lesser|library) GENERAL public {_LICENSE}"),
    ("lgpl", "LGPL"),
    ("gpl", f"GNU (?:{_GPL}|public {_LICENSE}|gpl)"),
    ("gpl", f"{_LICENSED_UNDER}GPL"),
    ("gpl", "licence publique générale GNU"),
    ("gpl", "licencia pública general (?:de )?GNU"),
    ("gfdl", f"GNU (?:free documentation {_LICENSE}|fdl)"),
    ("gfdl", "GFDL"),
    ("apache", f"APACHE (?:software )?{_LICENSE}"),
    ("mit", f"MIT (?:style )?{_LICENSE}d?"),
    ("mit", f"EXPAT {_LICENSE}"),
    ("mit", "unter der MIT lizenz"),
    ("mit", "(?:sous licence|bajo (?:la )?licencia) MIT"),
    ("x11", f"X11 {_LICENSE}"),
    ("isc", f"ISC {_LICENSE}"),
    ("bsd", f"BSD (?:style |like )?{_LICENSE}d?"),
    ("mpl", f"MOZILLA public {_LICENSE}"),
    ("npl", f"NETSCAPE public {_LICENSE}"),
    ("epl", f"ECLIPSE public {_LICENSE}"),
    ("edl", f"ECLIPSE distribution {_LICENSE}"),
    ("cpl", f"COMMON public {_LICENSE}"),
    ("cpal", f"common public ATTRIBUTION {_LICENSE}"),
    ("ipl", f"IBM public {_LICENSE}"),
    ("cddl", f"common development and DISTRIBUTION {_LICENSE}"),
    ("eupl", f"EUROPEAN union public {_LICENSE}"),
    ("cecill", "CECILL"),
    ("afl", f"ACADEMIC free {_LICENSE}"),
    ("ms-pl", f"MICROSOFT public {_LICENSE}"),
    ("ms-rl", f"MICROSOFT reciprocal {_LICENSE}"),
    ("apsl", f"APPLE public source {_LICENSE}"),
    ("upl", f"universal PERMISSIVE {_LICENSE}"),
    ("sspl", f"SERVER side public {_LICENSE}"),
    ("rpl", f"RECIPROCAL public {_LICENSE}"),
    ("ncsa", f"NCSA open source {_LICENSE}"),
    ("nasa", "NASA open source agreement"),
    ("psf", f"PYTHON software foundation {_LICENSE}"),
    ("php", f"PHP {_LICENSE}"),
    ("ruby", f"{_LICENSED_UNDER}RUBY {_LICENSE}"),
    ("vim", f"VIM {_LICENSE}"),
    ("zpl", f"ZOPE public {_LICENSE}"),
    ("zlib", f"ZLIB (?:libpng )?{_LICENSE}"),
    ("postgresql", f"POSTGRESQL {_LICENSE}"),
    ("openldap", f"OPENLDAP public {_LICENSE}"),
    ("openssl", f"OPENSSL {_LICENSE}"),
    ("lppl", f"LATEX project public {_LICENSE}"),
    ("w3c", f"W3C (?:software|document)(?: notice)?(?: and)?(?: document)? {_LICENSE}"),
    ("ofl", f"open FONT {_LICENSE}"),
    ("blueoak", f"blue OAK model {_LICENSE}"),
    ("hippocratic", f"HIPPOCRATIC {_LICENSE}"),
    ("commons-clause", "COMMONS clause"),
    ("openrail", "OPENRAIL"),
    ("unlicense", "the UNLICENSE"),
    ("wtfpl", "WTFPL"),
    ("odbl", f"open DATABASE {_LICENSE}"),
    ("odbl", "ODBL"),
    ("odc-by", f"open data COMMONS attribution {_LICENSE}"),
    ("pddl", f"public domain DEDICATION (?:and )?{_LICENSE}"),
    ("ogl", f"open GOVERNMENT {_LICENSE}"),
    ("etalab", "licence OUVERTE"),
    ("lal", "licence art LIBRE"),
    ("opl", f"open PUBLICATION {_LICENSE}"),
    ("gutenberg", f"project GUTENBERG (?:tm )?{_LICENSE}"),
    ("creative-commons", f"creative COMMONS (?:{_LICENSE}|lizenz)"),
    ("creative-commons", "(?:licence|licencia) creative COMMONS"),
]

# Rights statements that do not name a license.
_STATEMENTS = [
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public DOMAIN"),
    (
        "public-domain",
        "this (?:work|file|text|image|code|software) is in the public DOMAIN",
    ),
    ("public-domain", "(?:ist|sind) GEMEINFREI"),
    (
        "no-ai-training",
        "(?:may|must|shall) not be used (?:for|in) (?:the )?TRAINING (?:of )?(?:ai|artificial|machine)",
    ),
    ("no-ai-training", "(?:no|not for) (?:ai|machine learning) TRAINING"),
    ("no-ai-training", "rights are reserved including those for text and data MINING"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non COMMERCIAL (?:use|purposes) only",
    ),
    ("proprietary", "PROPRIETARY and confidential"),
    ("proprietary", "confidential and PROPRIETARY"),
    (
        "proprietary",
        "unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:_ ){0,8}is (?:strictly )?PROHIBITED",
    ),
    ("proprietary", f"end user {_LICENSE} AGREEMENT"),
    ("reserved", "no part of this (?:_ ){1,3}may be REPRODUCED"),
    ("reserved", "may not be published broadcast REWRITTEN or redistributed"),
    ("reserved", "alle rechte VORBEHALTEN"),
    ("reserved", "tous DROITS r[éÉe]serv[éÉe]s"),
    ("reserved", "todos los derechos RESERVADOS"),
    ("reserved", "todos os direitos RESERVADOS"),
    ("reserved", "tutti i diritti RISERVATI"),
    ("reserved", "alle rechten VOORBEHOUDEN"),
]

# Generic phrases that often appear within more specific signatures.
_PHRASES = [
    ("cc-by", "CC by"),
    ("gpl", "general public LICENSE"),
    ("reserved", "all rights RESERVED"),
]

PHRASE_PRIORITY = 0

RULES = tuple(
    Rule(label, signature, priority, confidence)
    for priority, confidence, signatures in [
        (6, 1.0, _TAGS),
        (5, 0.98, _TEXTS),
        (4, 0.95, _LINKS),
        (3, 0.9, _EXACT_NAMES),
        (2, 0.75, _NAMES),
        (1, 0.6, _STATEMENTS),
        (PHRASE_PRIORITY, 0.5, _PHRASES),
    ]
    for label, signature in signatures
)
