"""License detection rules, as regular expressions over lowercase words joined by single spaces.

In this normalized text, a version such as 2.0 becomes "2 0" and a URL becomes "gnu org licenses". Labels follow
SPDX identifiers, lowercased and without a minor version of 0.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Every match of `pattern` must contain the word `keyword`.

    A rule without a label only suppresses other matches. If the pattern has a group named `at`, the
    detection spans only that group and the rest is context.
    """

    label: str | None
    priority: int
    keyword: str
    pattern: str


# Rule priorities, ordered by confidence in each type of evidence.
DENIAL = 100
TAG = 99
WORDING = 95
NAME = 90
LINK = 85
SHORT = 70
FAMILY = 50
HINT = 20

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OSI = "opensource org licenses?"
_GNU_URL = "gnu org licenses (?:old licenses )?"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided)"
_NEGATION = "(?:not|never|no longer|(?:is|are|was|were)n(?: |’)t)"


def _spdx_signature(identifier: str) -> tuple[int, str, str]:
    """Build a signature matching an SPDX identifier, alone or in an expression such as "MIT OR Apache-2.0"."""
    preceding_operands = r"(?:(?:\S+ ){1,7}?(?:or|and) ){0,3}?"
    return (
        TAG,
        "spdx",
        f"spdx {_LICENSE} identifier {preceding_operands}(?P<at>{identifier})",
    )


# Maps each label to its (priority, keyword, pattern) signatures.
_SIGNATURES: dict[str | None, list[tuple[int, str, str]]] = {
    None: [
        # The match includes the first word of the license name, so it overlaps and suppresses that detection.
        (
            DENIAL,
            "under",
            rf"{_NEGATION} {_GRANTED} under (?:the terms of )?(?:the |an? )?\S+",
        ),
        (DENIAL, "domain", "not (?:yet )?in the public domain"),
        (DENIAL, "domain", "public domain name(?:s| system)?"),
        (
            DENIAL,
            "compatible",
            "[al]?gpl(?: ?v?[23])? compatible|compatible with the (?:gnu )?[al]?gpl",
        ),
        (DENIAL, "plate", f"(?:mit|bsd|isc) {_LICENSE} plate"),
    ],
    # Permissive software licenses
    "mit": [
        _spdx_signature("mit"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ),
        (
            WORDING,
            "portions",
            "this permission notice shall be included in all copies or substantial portions",
        ),
        (
            NAME,
            "under",
            f"under (?:the terms of )?(?:the |an? )?mit (?:style )?{_LICENSE}",
        ),
        (NAME, "expat", f"(?:mit )?expat {_LICENSE}"),
        (NAME, "lizenz", "unter der mit lizenz"),
        (NAME, "licence", "sous (?:la )?licence mit|mit licence"),
        (NAME, "licencia", "licencia mit"),
        (LINK, "opensource", f"{_OSI} mit"),
        (SHORT, "license", "mit license|license mit"),
        (SHORT, "licensed", "mit licensed|licensed under (?:the )?mit"),
    ],
    "mit-0": [
        _spdx_signature("mit 0"),
        (NAME, "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ],
    "x11": [
        (WORDING, "consortium", "name of the x consortium shall not be used"),
        (NAME, "x11", f"x11 {_LICENSE}"),
    ],
    "apache-2": [
        _spdx_signature("apache 2 0"),
        (NAME, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (NAME, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? (?:{_LICENSE}d?|lizenz)"),
        (
            NAME,
            "apache",
            f"(?:{_LICENSE}|licencia|lizenz) apache {_VERSION_PREFIX}2(?: 0)?",
        ),
        (
            WORDING,
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (LINK, "apache", "apache org licenses license 2 0"),
        (SHORT, "apache", "under (?:the )?apache v?2(?: 0)?"),
    ],
    "apache-1.1": [
        _spdx_signature("apache 1 1"),
        (NAME, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ],
    "apache": [(FAMILY, "apache", f"apache (?:software )?{_LICENSE}")],
    "bsd-2-clause": [
        _spdx_signature("bsd 2 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
        ),
        (NAME, "freebsd", f"freebsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        _spdx_signature("bsd 3 clause"),
        (
            WORDING,
            "endorse",
            r"(?:redistribution and use in source and binary forms (?:\S+ ){1,120}?)?"
            r"neither the name of (?:\S+ ){1,20}?may be used to endorse or promote",
        ),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
        ),
        (NAME, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ],
    "bsd-4-clause": [
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this software",
        ),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
        ),
    ],
    "bsd-3-clause-clear": [(NAME, "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear")],
    "0bsd": [
        _spdx_signature("0bsd"),
        (NAME, "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
        (SHORT, "0bsd", "0bsd"),
    ],
    "bsd": [
        (SHORT, "redistribution", "redistribution and use in source and binary forms"),
        (FAMILY, "bsd", f"bsd (?:style |like )?{_LICENSE}d?|{_LICENSE} bsd"),
    ],
    "isc": [
        _spdx_signature("isc"),
        (
            WORDING,
            "fee",
            "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
        ),
        (NAME, "isc", f"isc {_LICENSE}"),
        (SHORT, "isc", f"{_LICENSE} isc"),
    ],
    "zlib": [
        _spdx_signature("zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ],
    "bsl-1": [
        _spdx_signature("bsl 1 0"),
        (NAME, "boost", f"boost software {_LICENSE}"),
        (LINK, "boost", "boost org license 1 0"),
    ],
    "psf-2": [
        _spdx_signature("psf 2 0"),
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (SHORT, "psf", f"psf {_LICENSE}"),
    ],
    "php-3": [
        _spdx_signature("php 3 01?"),
        (
            NAME,
            "php",
            f"php {_LICENSE} {_VERSION_PREFIX}3|version 3 01? of the php {_LICENSE}",
        ),
    ],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby")],
    "postgresql": [
        _spdx_signature("postgresql"),
        (NAME, "postgresql", f"postgresql {_LICENSE}"),
    ],
    "openssl": [
        (NAME, "openssl", f"openssl {_LICENSE}"),
        (WORDING, "openssl", "software developed by the openssl project"),
    ],
    "curl": [(NAME, "curl", f"curl {_LICENSE}")],
    "ncsa": [_spdx_signature("ncsa"), (NAME, "ncsa", f"ncsa open source {_LICENSE}")],
    "upl-1": [
        _spdx_signature("upl 1 0"),
        (NAME, "permissive", f"universal permissive {_LICENSE}"),
    ],
    "afl-3": [
        (NAME, "academic", f"academic free {_LICENSE}"),
        (SHORT, "afl", f"afl {_VERSION_PREFIX}3 0"),
    ],
    "ecl-2": [
        _spdx_signature("ecl 2 0"),
        (NAME, "educational", f"educational community {_LICENSE}"),
    ],
    "blueoak-1": [
        _spdx_signature("blueoak 1 0 0"),
        (NAME, "oak", f"blue oak model {_LICENSE}"),
        (LINK, "blueoakcouncil", "blueoakcouncil org license"),
    ],
    "mulanpsl-2": [
        _spdx_signature("mulanpsl 2 0"),
        (NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ],
    "unicode": [(NAME, "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement| v3)")],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
        )
    ],
    "zpl-2.1": [_spdx_signature("zpl 2 1"), (NAME, "zope", f"zope public {_LICENSE}")],
    "ms-pl": [
        _spdx_signature("ms pl"),
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
    ],
    "artistic-2": [
        _spdx_signature("artistic 2 0"),
        (NAME, "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ],
    "artistic": [
        (FAMILY, "artistic", f"(?:under the|perl) artistic {_LICENSE}"),
        (SHORT, "perl", "under the same terms as perl"),
    ],
    "beerware": [
        (NAME, "beerware", f"beerware {_LICENSE}"),
        (WORDING, "beer", "you can buy me a beer in return"),
    ],
    "wtfpl": [(SHORT, "wtfpl", "wtfpl")],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    # Copyleft software licenses
    "gpl-3": [
        _spdx_signature("gpl 3 0"),
        (NAME, "general", f"(?:gnu )?{_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
        (NAME, "gnu", f"version 3 of the gnu {_GPL}"),
        (LINK, "gnu", f"{_GNU_URL}gpl 3 0"),
        (SHORT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
        (SHORT, "gplv3", "(?:gnu )?gplv3"),
    ],
    "gpl-2": [
        _spdx_signature("gpl 2 0"),
        (NAME, "general", f"(?:gnu )?{_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
        (NAME, "gnu", f"version 2 of the gnu {_GPL}"),
        (LINK, "gnu", f"{_GNU_URL}gpl 2 0"),
        (SHORT, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
        (SHORT, "gplv2", "(?:gnu )?gplv2"),
    ],
    "gpl-1": [(NAME, "general", f"(?:gnu )?{_GPL} {_BY_FSF}version 1")],
    "gpl": [
        (FAMILY, "general", f"(?:gnu )?{_GPL}"),
        (FAMILY, "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_LICENSE} gpl|under the gpl"),
        (
            FAMILY,
            "gnu",
            "licence publique générale gnu|licencia pública general (?:de )?gnu",
        ),
    ],
    "lgpl-3": [
        _spdx_signature("lgpl 3 0"),
        (NAME, "lesser", f"(?:gnu )?lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
        (LINK, "gnu", f"{_GNU_URL}lgpl 3 0"),
        (SHORT, "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
        (SHORT, "lgplv3", "lgplv3"),
    ],
    "lgpl-2.1": [
        _spdx_signature("lgpl 2 1"),
        (NAME, "lesser", f"(?:gnu )?lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}2 1"),
        (LINK, "gnu", f"{_GNU_URL}lgpl 2 1"),
        (SHORT, "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
        (SHORT, "lgplv2", "lgplv2 1"),
    ],
    "lgpl-2": [
        (
            NAME,
            "library",
            f"(?:gnu )?library {_GPL}(?: {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?)?",
        )
    ],
    "lgpl": [
        (FAMILY, "lesser", f"(?:gnu )?lesser {_GPL}"),
        (FAMILY, "lgpl", "(?:gnu )?lgpl"),
    ],
    "agpl-3": [
        _spdx_signature("agpl 3 0"),
        (NAME, "affero", f"(?:gnu )?affero {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
        (LINK, "gnu", f"{_GNU_URL}agpl(?: 3 0)?"),
        (SHORT, "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
        (SHORT, "agplv3", "agplv3"),
    ],
    "agpl": [
        (FAMILY, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
        (FAMILY, "agpl", "(?:gnu )?agpl"),
    ],
    "mpl-2": [
        _spdx_signature("mpl 2 0"),
        (
            NAME,
            "mozilla",
            f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
        ),
        (LINK, "mozilla", "mozilla org mpl 2 0"),
        (SHORT, "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ],
    "mpl-1.1": [
        (NAME, "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1"),
        (SHORT, "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ],
    "mpl": [(FAMILY, "mozilla", f"mozilla public {_LICENSE}")],
    "epl-2": [
        _spdx_signature("epl 2 0"),
        (NAME, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (SHORT, "epl", f"epl {_VERSION_PREFIX}2 0"),
    ],
    "epl-1": [
        _spdx_signature("epl 1 0"),
        (NAME, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
        (LINK, "eclipse", "eclipse org legal epl v10"),
    ],
    "epl": [(FAMILY, "eclipse", f"eclipse public {_LICENSE}")],
    "cpl-1": [
        _spdx_signature("cpl 1 0"),
        (NAME, "common", f"common public {_LICENSE}"),
    ],
    "cpal-1": [
        _spdx_signature("cpal 1 0"),
        (NAME, "attribution", f"common public attribution {_LICENSE}"),
    ],
    "cddl": [
        (NAME, "distribution", f"common development and distribution {_LICENSE}"),
        (SHORT, "cddl", f"cddl {_VERSION_PREFIX}1 [01]"),
    ],
    "eupl": [
        (NAME, "european", f"european union public {_LICENSE}"),
        (SHORT, "eupl", f"eupl(?: {_VERSION_PREFIX}1 [012])?"),
    ],
    "cecill": [
        (SHORT, "cecill", f"(?:licence )?cecill(?: [bc]| {_VERSION_PREFIX}2(?: 1)?)?")
    ],
    "osl-3": [
        (NAME, "software", f"open software {_LICENSE}"),
        (SHORT, "osl", f"osl {_VERSION_PREFIX}3 0"),
    ],
    "ms-rl": [
        _spdx_signature("ms rl"),
        (NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ],
    "apsl-2": [
        _spdx_signature("apsl 2 0"),
        (NAME, "apple", f"apple public source {_LICENSE}"),
    ],
    "ipl-1": [_spdx_signature("ipl 1 0"), (NAME, "ibm", f"ibm public {_LICENSE}")],
    "lppl": [
        (NAME, "latex", f"latex project public {_LICENSE}"),
        (SHORT, "lppl", "lppl"),
    ],
    "sleepycat": [(NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}")],
    # Source-available licenses with usage restrictions
    "sspl-1": [
        (NAME, "server", f"server side public {_LICENSE}"),
        (SHORT, "sspl", "sspl"),
    ],
    "busl-1.1": [
        (NAME, "business", f"business source {_LICENSE}"),
        (SHORT, "busl", "busl 1 1"),
    ],
    "elastic-2": [
        _spdx_signature("elastic 2 0"),
        (NAME, "elastic", f"elastic {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?)?"),
    ],
    "fsl-1.1": [(NAME, "functional", f"functional source {_LICENSE}")],
    "commons-clause": [(NAME, "commons", f"commons clause(?: {_LICENSE} condition)?")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|small business|shield|strict|perimeter|free trial)",
        )
    ],
    "hippocratic": [(NAME, "hippocratic", f"hippocratic {_LICENSE}")],
    "openrail": [
        (NAME, "openrail", "(?:creativeml |bigscience |bigcode )?openrail(?: m)?"),
        (NAME, "responsible", f"responsible ai {_LICENSE}"),
    ],
    # Creative Commons
    "cc-by": [
        (NAME, "commons", _CC),
        (
            NAME,
            "commons",
            "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
        ),
        (LINK, "creativecommons", f"{_CC_URL} by"),
        (SHORT, "cc", "cc by"),
    ],
    "cc-by-sa": [
        (NAME, "commons", f"{_CC} {_SA}"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            NAME,
            "partage",
            "(?:creative commons )?attribution partage dans les mêmes conditions",
        ),
        (NAME, "atribución", "(?:creative commons )?atribución compartir ?igual"),
        (LINK, "creativecommons", f"{_CC_URL} by sa"),
        (SHORT, "cc", "cc by sa"),
    ],
    "cc-by-nd": [
        (NAME, "commons", f"{_CC} {_ND}"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
        ),
        (LINK, "creativecommons", f"{_CC_URL} by nd"),
        (SHORT, "cc", "cc by nd"),
    ],
    "cc-by-nc": [
        (NAME, "commons", f"{_CC} {_NC}"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell",
        ),
        (
            NAME,
            "commerciale",
            r"(?:creative commons )?attribution pas d(?: |\S{3})utilisation commerciale",
        ),
        (NAME, "atribución", "(?:creative commons )?atribución no ?comercial"),
        (LINK, "creativecommons", f"{_CC_URL} by nc"),
        (SHORT, "cc", "cc by nc"),
    ],
    "cc-by-nc-sa": [
        (NAME, "commons", f"{_CC} {_NC} {_SA}"),
        (LINK, "creativecommons", f"{_CC_URL} by nc sa"),
        (SHORT, "cc", "cc by nc sa"),
    ],
    "cc-by-nc-nd": [
        (NAME, "commons", f"{_CC} {_NC} {_ND}"),
        (LINK, "creativecommons", f"{_CC_URL} by nc nd"),
        (SHORT, "cc", "cc by nc nd"),
    ],
    "cc0": [
        (NAME, "commons", "creative commons (?:zero|cc0|public domain dedication)"),
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (LINK, "publicdomain", "creativecommons org publicdomain zero"),
        (SHORT, "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ],
    "cc": [
        (
            FAMILY,
            "commons",
            f"creative commons (?:{_LICENSE}|lizenz)|(?:licence|licencia) creative commons",
        )
    ],
    # Documentation, data and font licenses
    "gfdl": [
        (NAME, "gnu", f"gnu free documentation {_LICENSE}"),
        (
            WORDING,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (LINK, "fdl", f"{_GNU_URL}fdl"),
        (SHORT, "gfdl", "gfdl"),
    ],
    "opl-1": [(NAME, "publication", f"open publication {_LICENSE}")],
    "fal": [(NAME, "art", f"free art {_LICENSE}|licence art libre")],
    "odbl-1": [
        (NAME, "database", f"open database {_LICENSE}"),
        (SHORT, "odbl", "odbl"),
    ],
    "odc-by-1": [
        (NAME, "commons", f"open data commons attribution {_LICENSE}"),
        (SHORT, "odc", "odc by"),
    ],
    "pddl-1": [
        _spdx_signature("pddl 1 0"),
        (NAME, "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
        (LINK, "pddl", "opendatacommons org licenses pddl"),
    ],
    "cdla-permissive": [
        (NAME, "permissive", f"(?:cdla|community data {_LICENSE} agreement) permissive")
    ],
    "cdla-sharing": [
        (NAME, "sharing", f"(?:cdla|community data {_LICENSE} agreement) sharing")
    ],
    "ogl": [(NAME, "government", f"open government {_LICENSE}")],
    "etalab-2": [(NAME, "ouverte", "licence ouverte"), (SHORT, "etalab", "etalab 2 0")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "nlod": [(NAME, "norwegian", f"norwegian {_LICENSE} for open government data")],
    "ofl-1.1": [
        _spdx_signature("ofl 1 1"),
        (NAME, "font", f"(?:sil )?open font {_LICENSE}"),
        (LINK, "ofl", "scripts sil org ofl"),
    ],
    # Public domain dedications and rights reservations
    "unlicense": [
        _spdx_signature("unlicense"),
        (
            WORDING,
            "unencumbered",
            "this is free and unencumbered software released into the public domain",
        ),
        (SHORT, "unlicense", "the unlicense|unlicense org"),
    ],
    "public-domain": [
        (
            NAME,
            "domain",
            "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
        ),
        (LINK, "publicdomain", "creativecommons org publicdomain mark"),
        (SHORT, "restrictions", "no known copyright restrictions"),
        (FAMILY, "domain", "public domain"),
        (FAMILY, "gemeinfrei", "gemeinfrei"),
        (FAMILY, "domaine", "dans le domaine public"),
        (FAMILY, "dominio", "(?:de|en el) dominio público"),
    ],
    "all-rights-reserved": [
        (SHORT, "reserved", "all rights (?:are )?reserved"),
        (SHORT, "vorbehalten", "alle rechte vorbehalten"),
        (SHORT, "droits", "tous droits (?:réservés|reserves)"),
        (SHORT, "reservados", "todos (?:los derechos|os direitos) reservados"),
        (SHORT, "riservati", "tutti i diritti (?:sono )?riservati"),
        (SHORT, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "proprietary": [
        (WORDING, "reproduced", r"no part of this (?:\S+ ){1,3}may be reproduced"),
        (
            WORDING,
            "prohibited",
            r"unauthori[sz]ed (?:copying|reproduction|use|distribution) (?:\S+ ){0,10}?is (?:strictly )?prohibited",
        ),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            SHORT,
            "confidential",
            "proprietary and confidential|confidential and proprietary",
        ),
        (FAMILY, "agreement", f"end user {_LICENSE} agreement"),
    ],
    "non-commercial": [
        (
            FAMILY,
            "commercial",
            "for (?:personal (?:and )?)?non commercial (?:use|purposes) only|not for commercial use",
        ),
        (FAMILY, "research", "for (?:academic )?research (?:use|purposes) only"),
    ],
    "no-training": [
        (
            WORDING,
            "train",
            r"(?:may|must|shall) not be used to train (?:\S+ ){0,3}?"
            r"(?:ai|artificial intelligence|machine learning|language models?)",
        ),
        (
            WORDING,
            "mining",
            r"text and data mining (?:\S+ ){0,6}?(?:reserved|prohibited)",
        ),
    ],
    "copyright": [
        (HINT, "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
        (HINT, "©", r"© (?:19|20)\d\d"),
    ],
}

RULES = tuple(
    Rule(label, *signature)
    for label, signatures in _SIGNATURES.items()
    for signature in signatures
)
