"""Reference implementations of URL resolution, URL canonicalization and robots.txt rules."""

import re

ASCII_SPACE = " \t\n\x0b\x0c\r"
URL_PARTS = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?",
    re.S,
)


def remove_dot_segments(path):
    if not path.startswith("/"):
        return path
    output = ""
    while path:
        segment = re.match(r"/[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            output = output.rpartition("/")[0] if segment == "/.." else output
        else:
            output += segment
    return output


def resolve(base, href):
    scheme, authority, path, query, fragment = URL_PARTS.fullmatch(
        href.strip(ASCII_SPACE)
    ).groups()
    has_path = bool(path)
    if scheme is None:
        scheme, base_authority, base_path, base_query, _ = URL_PARTS.fullmatch(
            base.strip(ASCII_SPACE)
        ).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path = base_path
                query = base_query if query is None else query
            elif not path.startswith("/"):
                base_dir = (
                    "/"
                    if authority is not None and not base_path
                    else base_path[: base_path.rfind("/") + 1]
                )
                path = base_dir + path
    if scheme is None or re.search(
        r"[\[\]]", re.sub(r"\[[^\[\]]*\]", "", authority or "")
    ):
        return None
    path = remove_dot_segments(path) if has_path else path
    components = zip(("//", "", "?", "#"), (authority, path, query, fragment))
    return f"{scheme}:" + "".join(
        delimiter + part for delimiter, part in components if part is not None
    )


def resolve_on_page(page_url, base_href, href):
    return resolve(
        base_href is not None and resolve(page_url, base_href) or page_url, href
    )


def encode(text):
    escaped = "".join(
        c if "!" <= c <= "~" else "".join(f"%{byte:02X}" for byte in c.encode())
        for c in text
    )
    return re.sub("%[0-9a-fA-F]{2}", lambda match: match[0].upper(), escaped)


def canonicalize_url(url):
    if url is None:
        return None
    scheme, authority, path, query, _ = URL_PARTS.fullmatch(
        url.strip(ASCII_SPACE)
    ).groups()
    if (scheme or "").lower() not in ("http", "https") or authority is None:
        return None
    userinfo, at_sign, host_port = authority.rpartition("@")
    if not host_port.partition(":")[0] or re.search(
        r"[\[\]]|[^\S\x1c-\x1f]", host_port
    ):
        return None
    params = sorted(
        param.partition("=")[::2] for param in encode(query or "").split("&") if param
    )
    query = (
        "?" + "&".join(f"{name}={value}" for name, value in params) if params else ""
    )
    return f"{scheme.lower()}://{userinfo}{at_sign}{host_port.lower()}{encode(path) or '/'}{query}"


def origin_of(key):
    scheme, authority = URL_PARTS.fullmatch(key).groups()[:2]
    return f"{scheme}://{authority.rpartition('@')[2]}"


def host_of(key):
    return origin_of(key).partition("://")[2].partition(":")[0]


def robots_rules(text, agent="adbot"):
    groups, in_agent_lines = [], False
    for line in re.split(
        "[\r\n]", (text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    ):
        field, colon, value = line.partition("#")[0].partition(":")
        field = field.strip(" \t").lower()
        value = value.strip(" \t")
        if colon and field == "user-agent":
            if not in_agent_lines:
                groups.append(([], []))
            groups[-1][0].append(value.lower())
            in_agent_lines = True
        elif colon and field in ("allow", "disallow"):
            in_agent_lines = False
            if groups and value:
                groups[-1][1].append((encode(value), field == "allow"))
    matched_agent = agent if any(agent in agents for agents, _ in groups) else "*"
    return {
        rule for agents, rules in groups if matched_agent in agents for rule in rules
    }


def find_disallow_pattern(rules, key):
    path = "/" + key.split("/", 3)[3]

    def matches(pattern):
        regex = ".*".join(map(re.escape, pattern.removesuffix("$").split("*")))
        return re.match(regex + ("$" if pattern.endswith("$") else ""), path)

    matching = sorted(
        (-len(pattern), not allow, pattern)
        for pattern, allow in rules
        if matches(pattern)
    )
    return matching[0][2] if matching and matching[0][1] else None
