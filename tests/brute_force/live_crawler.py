"""Reference crawler that replays recorded responses one URL at a time."""

from collections import defaultdict, namedtuple

from tests.brute_force import pages, urls
from tests.brute_force.crawler import bfs_distances, redirects

NO_RESPONSE = namedtuple("Response", "status location html")(None, None, None)


class LiveCrawler:
    def __init__(self, tables):
        self.domains = [
            row.domain_name.lower()
            for row in tables["allowed_domains"]
            if row.domain_name
        ]
        self.recorded, self.tried = defaultdict(list), {}
        for row in sorted(tables["recorded_responses"]):
            self.recorded[urls.canonicalize_url(row.url)].append(row)

    def download(self, key):
        if key not in self.tried:
            responses, self.tried[key] = self.recorded[key] or [NO_RESPONSE], []
            for response in (responses + responses[-1:] * 2)[:3]:
                self.tried[key].append(response)
                if response.status not in (
                    None,
                    408,
                    429,
                    500,
                    502,
                    503,
                    504,
                    522,
                    524,
                ):
                    break
        return self.tried[key][-1]

    def request(self, key, anywhere=False, for_robots=False):
        """Follow redirects and return the final page's URL key, or None if the request does not succeed."""
        for hops in range(21):
            onsite = key and any(
                f".{urls.host_of(key)}".endswith(f".{domain}")
                for domain in self.domains
            )
            if (
                not key
                or not (onsite or anywhere and not hops)
                or not (for_robots or self.permitted(key))
            ):
                return None
            page = self.download(key)
            if not redirects(page):
                return key if page.status in range(200, 300) else None
            key = urls.canonicalize_url(urls.resolve(key, page.location))
        return None

    def permitted(self, key):
        robots_key = self.request(
            f"{urls.origin_of(key)}/robots.txt", anywhere=True, for_robots=True
        )
        return (
            not robots_key
            or urls.find_disallow_pattern(
                urls.robots_rules(self.download(robots_key).html), key
            )
            is None
        )

    def follow(self, key, hrefs):
        base = pages.base_href(self.download(key).html)
        return {
            self.request(urls.canonicalize_url(urls.resolve_on_page(key, base, href)))
            for href in hrefs
        } - {None}

    def crawl(self, start_urls):
        def get_next_pages(key):
            return self.follow(
                key, filter(None, [pages.next_href(self.download(key).html)])
            )

        start_keys = {
            self.request(urls.canonicalize_url(url), anywhere=True)
            for url in start_urls
        } - {None}
        listings = bfs_distances(start_keys, get_next_pages)
        ads = {
            ad
            for key in listings
            for ad in self.follow(key, pages.ad_hrefs(self.download(key).html))
        }
        return [
            (key, len(attempts), attempts[-1].status, key in listings, key in ads)
            + tuple(pages.record(attempts[-1].html if key in ads else None))
            for key, attempts in self.tried.items()
        ]

    def responses(self):
        return [
            (key, resp.status)
            for key, attempts in self.tried.items()
            for resp in attempts
            if resp.status is not None
        ]
