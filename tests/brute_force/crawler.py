"""Reference crawler that visits stored pages sequentially."""

import re
from collections import deque

from tests.brute_force import pages, urls


def succeeded(fetch):
    return 200 <= fetch.status <= 299


def redirects(fetch):
    return fetch.status in (301, 302, 303, 307, 308) and bool(fetch.location)


def ad_fetches(fetches):
    return {
        fetch
        for fetch in fetches
        if succeeded(fetch) and re.search("-adv[0-9]", fetch.url)
    }


def get_fetch_histories(fetches):
    """Return the distinct fetches for each URL key, oldest first."""
    by_key = {}
    for fetch in sorted(
        set(fetches), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
    ):
        by_key.setdefault(urls.canonicalize_url(fetch.url), []).append(fetch)
    by_key.pop(None, None)
    return by_key


def bfs_distances(start_nodes, get_successors):
    distances = dict.fromkeys(start_nodes, 0)
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for successor in get_successors(node):
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


class Crawler:
    def __init__(self, fetches, domains):
        self.pages = {
            key: history[-1] for key, history in get_fetch_histories(fetches).items()
        }
        self.domains = [row.domain_name.lower() for row in domains if row.domain_name]

    def onsite(self, key):
        return any(
            f".{urls.host_of(key)}".endswith(f".{domain}") for domain in self.domains
        )

    def rules(self, origin):
        robots_fetch = self.pages.get(f"{origin}/robots.txt")
        return (
            urls.robots_rules(robots_fetch.html)
            if robots_fetch and succeeded(robots_fetch)
            else set()
        )

    def permitted(self, key):
        return urls.find_disallow_pattern(self.rules(urls.origin_of(key)), key) is None

    def lookup(self, key, is_start=False, checked=True):
        """Follow redirects from ``key`` and return the outcome, the final URL key and the redirect count."""
        for hops in range(21):
            if key is None:
                return "invalid", None, hops
            if checked and not (is_start and hops == 0) and not self.onsite(key):
                return "offsite", None, hops
            if checked and not self.permitted(key):
                return "robots", None, hops
            if key not in self.pages:
                return "missing", key, hops
            page = self.pages[key]
            if not redirects(page):
                return "ok" if succeeded(page) else "http_error", key, hops
            key = urls.canonicalize_url(urls.resolve(page.url, page.location))
        return "too_many_redirects", None, None

    def reach(self, keys, is_start=False):
        lookups = [self.lookup(key, is_start) for key in keys]
        return {key for outcome, key, _ in lookups if outcome == "ok"}

    def target(self, page_key, href):
        page = self.pages[page_key]
        return urls.canonicalize_url(
            urls.resolve_on_page(page.url, pages.base_href(page.html), href)
        )

    def next_keys(self, page_key):
        href = pages.next_href(self.pages[page_key].html)
        return [self.target(page_key, href)] if href else []

    def ad_keys(self, page_key):
        return [
            self.target(page_key, href)
            for href in pages.ad_hrefs(self.pages[page_key].html)
        ]

    def starts(self, start_urls, spider):
        return self.reach(
            [
                urls.canonicalize_url(row.url)
                for row in start_urls
                if row.spider == spider
            ],
            is_start=True,
        )

    def listings(self, start_keys, skipped=frozenset()):
        return bfs_distances(
            start_keys - skipped, lambda key: self.reach(self.next_keys(key)) - skipped
        )

    def ad_pages(self, listings):
        return self.reach(key for listing in listings for key in self.ad_keys(listing))

    def ad(self, key):
        return self.pages[key].url.partition("#")[0], *pages.record(
            self.pages[key].html
        )
