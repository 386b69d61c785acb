"""Selectors for extracting links and fields from a site's pages. Supporting a new site only requires a new profile."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from adsift.functions.selectors import ChildCondition, Selector, SelectorStep


@dataclass(frozen=True)
class SiteProfile:
    """Scraping configuration for a site whose listing pages link to ad pages and to the next listing page."""

    ad_links: Selector
    next_link: Selector
    fields: Mapping[str, Selector]
    ad_url_pattern: str

    def without_fields(self) -> "SiteProfile":
        """Return a copy without field selectors, so that jobs that only follow links skip field extraction."""
        return replace(self, fields={})


# Profile for the classified-ads boards.
AD_BOARD = SiteProfile(
    ad_links=Selector(
        (SelectorStep("a", class_token="title_synopsis_adv"),), attribute="href"
    ),
    next_link=Selector(
        (SelectorStep("a"),),
        attribute="href",
        children=(
            ChildCondition(
                SelectorStep("span", attr_name="class", attr_value="pageoff")
            ),
            ChildCondition(SelectorStep("span"), text="»"),
        ),
    ),
    fields={
        "name": Selector(
            (
                SelectorStep("td", class_token="name_adder"),
                SelectorStep("span", attr_name="itemprop", attr_value="name"),
            )
        ),
        "category": Selector(
            (
                SelectorStep(class_token="name_adder"),
                SelectorStep("span", attr_name="style", attr_value="color: #777"),
            )
        ),
        "number": Selector(
            (SelectorStep("span", attr_name="itemprop", attr_value="telephone"),)
        ),
    },
    ad_url_pattern="-adv[0-9]",
)

# Ad columns in feeds and workbooks.
AD_FIELDS = ("link", *AD_BOARD.fields)

# Selectors for article sites.
ARTICLE_FIELDS = {
    "headline": Selector(
        (SelectorStep("article"), SelectorStep("h1")), whole_text=True
    ),
    "advert": Selector((SelectorStep("div", class_token="ad"),), whole_text=True),
    "footer": Selector((SelectorStep("footer"),), whole_text=True),
}
NAVIGATION_LINKS = Selector((SelectorStep("nav"), SelectorStep("a")), attribute="href")

# Site-independent selectors.
ALL_LINKS = Selector((SelectorStep("a"),), attribute="href")
BASE_HREF = Selector((SelectorStep("base"),), attribute="href")
