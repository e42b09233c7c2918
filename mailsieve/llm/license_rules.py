"""Rules for detecting licences and rights notices, in descending order of priority.

Each entry has a label, prefilter keywords (every match contains at least one), and a regex matching
whole words in lower-cased, single-spaced text: "CC BY-NC 4.0" is normalised to ``cc by nc 4 0``.
Labels are lower-case SPDX identifiers where the wording identifies one, and licence families otherwise.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule. Its priority, from 1 to 100, is also its confidence as a percentage."""

    label: str
    keywords: str
    pattern: str
    priority: int


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE_VERSION_PREFIX = f"{_LICENSE} {_VERSION_PREFIX}"
_OR_LATER = r"(?:or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)"
_GPL = f"(?<!lesser )(?<!library )(?<!affero )general public {_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"

# Phrases from licence texts and their standard headers.
_LICENSE_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "apache-2.0",
        "apache",
        "apache license version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} 3 of the license {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} 2 (?:of the license )?{_OR_LATER}",
    ),
    ("gpl-3.0", "foundation", f"{_GPL} {_BY_FSF} 3"),
    ("gpl-2.0", "foundation", f"{_GPL} {_BY_FSF} 2"),
    (
        "gpl-3.0",
        "copyleft",
        "general public license is a free copyleft license for software and other kinds of works",
    ),
    ("lgpl-3.0", "lesser", f"lesser general public license {_BY_FSF} 3"),
    ("lgpl-2.1", "lesser", f"lesser general public license {_BY_FSF} 2 1"),
    ("lgpl-2.0", "library", f"library general public license {_BY_FSF} 2"),
    ("agpl-3.0", "affero", f"affero general public license {_BY_FSF} 3"),
    (
        "gfdl",
        "invariant",
        "with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    ("artistic", "perl", "under the same terms as perl (?:5 )?itself"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "proprietary",
        "unauthorized unauthorised",
        "unauthori[sz]ed copying of this file via any medium is strictly",
    ),
)

# Licence names with a version or variant, short identifiers, and licence URLs.
_VERSIONED_RULES = (
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE_VERSION_PREFIX}1 0"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LICENSE})|identifier mit 0"),
    ("mit", "mit", "(?:spdx license identifier|opensource org licenses?) mit"),
    ("isc", "isc", "(?:spdx license identifier|opensource org licenses?) isc"),
    ("0bsd", "0bsd zero", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "simplified freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("gpl-3.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    (
        "gpl-3.0",
        "general",
        f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?|version 3 of the gnu {_GPL}",
    ),
    (
        "gpl-2.0",
        "general",
        f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?|version 2 of the gnu {_GPL}",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "gpl gpl3 gplv3",
        f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gpl2 gplv2",
        f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?"),
    ("lgpl-3.0", "lesser", f"lesser general public {_LICENSE_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser general public {_LICENSE_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.0",
        "library",
        f"library general public {_LICENSE_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v?)2 1"),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?"),
    ("agpl-3.0", "affero", f"affero general public {_LICENSE_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-1.0", "affero", f"affero general public {_LICENSE_VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 ?0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}2 1",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    ("bsl-1.0", "boost bsl", f"(?:boost software {_LICENSE}|bsl) {_VERSION_PREFIX}1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic elv2", f"elastic {_LICENSE_VERSION_PREFIX}2(?: 0)?|elv2"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"mulan(?: permissive software {_LICENSE}| ?psl) {_VERSION_PREFIX}2",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?) {_VERSION_PREFIX}3 0",
    ),
    (
        "etalab-2.0",
        "ouverte etalab",
        f"(?:licence ouverte|etalab) {_VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland namensnennung {_VERSION_PREFIX}2 0",
    ),
    (
        "cdla-permissive",
        "agreement cdla",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "agreement cdla",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cc-by-4.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}4 0"),
    ("cc-by-3.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}3 0"),
    ("cc-by-2.5", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}2 5"),
    ("cc-by-2.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}2 0"),
    ("cc-by-sa-4.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}4 0"),
    ("cc-by-sa-3.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}3 0"),
    ("cc-by-sa-2.5", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}2 5"),
    ("cc-by-sa-2.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}2 0"),
    ("cc-by-nd-4.0", "cc commons", f"(?:cc by nd|{_CC} {_ND}) {_VERSION_PREFIX}4 0"),
    ("cc-by-nd-3.0", "cc commons", f"(?:cc by nd|{_CC} {_ND}) {_VERSION_PREFIX}3 0"),
    ("cc-by-nc-4.0", "cc commons", f"(?:cc by nc|{_CC} {_NC}) {_VERSION_PREFIX}4 0"),
    ("cc-by-nc-3.0", "cc commons", f"(?:cc by nc|{_CC} {_NC}) {_VERSION_PREFIX}3 0"),
    (
        "cc-by-nc-sa-4.0",
        "cc commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "cc commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        "cc commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        "cc commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}3 0",
    ),
    ("cc-by", "creativecommons", rf"{_CC_URL} by \d \d"),
    ("cc-by-sa", "creativecommons", rf"{_CC_URL} by sa \d \d"),
    ("cc-by-nd", "creativecommons", rf"{_CC_URL} by nd \d \d"),
    ("cc-by-nc", "creativecommons", rf"{_CC_URL} by nc \d \d"),
    ("cc-by-nc-sa", "creativecommons", rf"{_CC_URL} by nc sa \d \d"),
    ("cc-by-nc-nd", "creativecommons", rf"{_CC_URL} by n[cd] n[cd] \d \d"),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons|publicdomain) zero"),
    ("public-domain", "mark", "public ?domain mark 1 0"),
)

# Licence names without a version.
_NAME_RULES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
    (
        "mit",
        "mit expat",
        f"mit (?:licence|licen[sc]ed|lizenz|style {_LICENSE})|licencia mit|expat {_LICENSE}",
    ),
    (
        "apache",
        "apache",
        f"apache (?:licence|licen[sc]ed|lizenz|software {_LICENSE})|licencia apache",
    ),
    ("gpl", "general gpl", "general public licence|gnu gpl|gpl licen[sc]ed?"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:lesser|library) (?:general public {_LICENSE}|gpl)|lgpl",
    ),
    ("agpl", "affero agpl", f"affero (?:general public {_LICENSE}|gpl)|agpl"),
    ("gfdl", "documentation gfdl", f"gnu free documentation {_LICENSE}|gfdl"),
    ("bsd", "bsd", "bsd (?:style |like )?licen[sc]ed?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl {_LICENSE}",
    ),
    ("eupl", "union eupl", f"european union public {_LICENSE}|eupl"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified) artistic {_LICENSE}|terms of the artistic {_LICENSE}",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("sspl-1.0", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("ms-pl", "microsoft pl", f"microsoft public {_LICENSE}|ms pl {_LICENSE}"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE}|ms rl {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:notice and |and document )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("spl-1.0", "sun", f"sun public {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        f"openrail(?: m)?|open rail m|rail {_LICENSE} agreement",
    ),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("cc-by", "cc commons", f"cc by {_LICENSE}|{_CC}"),
    ("cc-by-sa", "cc commons", f"cc by sa|{_CC} {_SA}"),
    ("cc-by-nd", "cc commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-nc", "cc commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nc-sa", "cc commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "cc commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
)

# Rights notices that do not name a specific licence.
_NOTICE_RULES = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        r"without (?:\S+ ){0,3}?written (?:permission|consent) is (?:strictly )?prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:academic|research) (?:use|purposes) only",
    ),
    (
        "no-redistribution",
        "redistribute redistributed",
        "do not redistribute|(?:may|must) not be redistributed",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights? (?:for|to|of) text and data mining (?:is |are )?reserved",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \S+ is in the public domain"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
)

# Fallbacks for unidentified licences, suppressed by any overlapping match of a more specific rule.
_HINT_RULES = (
    ("unknown", "licensed licenced", r"licen[sc]ed under(?: \S+){1,8}"),
    (
        "unknown",
        "released distributed",
        rf"(?:released|distributed) under (?:\S+ ){{1,8}}?{_LICENSE}",
    ),
    ("unknown", "spdx", r"spdx license identifier \S+"),
)

RULES = tuple(
    LicenseRule(*entry, priority)
    for priority, entries in (
        (100, _LICENSE_TEXT_RULES),
        (90, _VERSIONED_RULES),
        (75, _NAME_RULES),
        (60, _NOTICE_RULES),
        (30, _HINT_RULES),
    )
    for entry in entries
)
