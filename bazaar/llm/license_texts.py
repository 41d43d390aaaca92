"""The wordings of license notices by SPDX identifier.

Short licenses stand here as their full grant, long ones (GPL, LGPL, AGPL, Apache,
MPL) by the header for source files and by the title and first lines of their text.
"""

from __future__ import annotations

VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"


def _header(thing: str, license: str, version: str) -> str:
    return (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _gnu(license: str, short: str, version: str, dated: str) -> list[str]:
    """The notices of one GNU license: short ones, file headers and the start of its text."""
    only = f"it under the terms of the GNU {license} version {version} as published by the Free Software Foundation."
    return [f"This work is licensed under the GNU {license}, version {version}.", f"Licensed under the GNU {license} v{version}.",
            f"Licensed under the {short}v{version}.", f"Licensed under the {short} v{version}.", f"Licensed under the {short}, version {version}.",
            *[_header(thing, license, version) for thing in ("program", "library")],
            f"This program is free software; you can redistribute it and/or modify {only}",
            f"GNU {license} Version {version}, {dated} Free Software Foundation, Inc. {VERBATIM}"]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    ports = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    found = {}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in code.split("-"))
        found[f"CC-{code}"] = [f"Licensed under CC {code}."]
        for version, port in ports.items():
            found[f"CC-{code}-{version}"] = [
                f"This work is licensed under a Creative Commons {name} {version} {port} License.", f"Creative Commons {name} {version}",
                f"Licensed under CC {code} {version}.", f"CC {code} {version}"]
    return found


TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007 Copyright (C) 2007"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-1.0": _gnu("General Public License", "GPL", "1", "February 1989 Copyright (C) 1989"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "June 1991 Copyright (C) 1991"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007 Copyright (C) 2007"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
                "that creates, contributes to the creation of, or owns Covered Software."],
    "BSD": [BSD, f"All rights reserved. {BSD}", "Licensed under the BSD License."],
    "ISC": [f"{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License."],
    "0BSD": [f"{PERMISSION}."],
    "Unlicense": ["This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "CC0 1.0 Universal"],
    **_creative_commons(),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
for _name, _notices in TEMPLATES.items():
    if not _name.startswith("LicenseRef"):
        _notices.append(f"SPDX-License-Identifier: {_name}")
