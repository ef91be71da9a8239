"""Licence notice templates, written in the markup parsed by ``licenses.compile_templates``."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    label: str
    markup: str


# Phrases that indicate a licence or reserved rights, wherever they appear in a text.
PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

_GRANT = (
    '<<beginOptional>>This <<var;name="work";match=".{1,3}">> is<<endOptional>> '
    '<<var;name="grant";match="licensed|released|distributed|published|available">> under '
    "<<beginOptional>>the terms of<<endOptional>> "
)

# The grants and standard headers of common open-source licences.
_SOFTWARE = (
    LicenseTemplate(
        "mit", _GRANT + 'the MIT <<var;name="license";match="license|licence">>'
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        '<<var;name="files";match=".{1,12}">> to deal in the <<var;name="work";match="software|materials">> without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies",
    ),
    LicenseTemplate(
        "apache-2.0",
        _GRANT
        + "the Apache License, <<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the License); "
        "you may not use this file except in compliance with the License<<endOptional>>",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use <<beginOptional>>of this software<<endOptional>> in source and binary forms, with or "
        "without modification, are permitted provided that the following conditions are met: "
        '<<var;name="bullet";match=".{0,1}">> Redistributions of source code must retain the '
        "<<beginOptional>>above<<endOptional>> copyright notice",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any "
        "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, "
        '<<var;name="version";match="v.|version">> 2.0',
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc0",
        _GRANT
        + "<<beginOptional>>the<<endOptional>> CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
)

# The titles and versions of the GNU licences.
_GNU = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}

# Creative Commons licences with restrictions beyond attribution, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

NOTICES = (
    *_SOFTWARE,
    *(
        LicenseTemplate(
            f"{name}-{version}",
            f"<<beginOptional>>{_GRANT} the<<endOptional>> {title} <<beginOptional>>as published by the Free Software "
            f"Foundation<<endOptional>> <<beginOptional>>either<<endOptional>> "
            f'<<var;name="version";match="version {version}|v{version}">>',
        )
        for name, (title, versions) in _GNU.items()
        for version in versions
    ),
    *(
        LicenseTemplate(
            f"cc-by-{short_name}",
            f'<<beginOptional>>{_GRANT} <<var;name="article";match="a|the|">><<endOptional>> '
            f'<<var;name="title";match="CC BY-{short_name}|Creative Commons Attribution-{full_name}">> '
            '<<var;name="version";match="2.0|2.5|3.0|4.0|">>',
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
    ),
)
