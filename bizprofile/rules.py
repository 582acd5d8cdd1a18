"""Site parameters, so that no review site is hard-coded in the operators."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteRules:
    """Constants that tie the extraction and lookup rules to one review site."""

    # Scheme and host of the review site; search and profile URLs hang off it.
    base_url: str = "https://reviews.example"
    # Host name that marks the site's own links (never a business website).
    site_domain: str = "reviews.example"
    # Search path prefix; the form-encoded company name follows it.
    search_path: str = "/search?query="
    # Path fragment of business profile pages.
    profile_path: str = "/review/"
    # Lower-case brand text; social links containing it belong to the site.
    brand_lower: str = "reviews"
    # Brand text that marks site boilerplate in company details (case-sensitive).
    brand_boilerplate: str = "Reviews"
    # Boilerplate prefix of the site's privacy notice, blanked in descriptions.
    privacy_boilerplate: str = "Pour prot"
    # Words that mark a bot-challenge title (case-sensitive).
    challenge_title_markers: tuple[str, ...] = ("Verifying", "Just a moment", "Cloudflare")
    # Phrases that mark a bot-challenge body anywhere in the page (case-sensitive).
    challenge_body_markers: tuple[str, ...] = ("Verifying your connection", "Just a moment")
    # Hosts whose links are never taken as a business website (case-sensitive).
    non_website_hosts: tuple[str, ...] = ("facebook", "twitter", "linkedin", "google", "instagram")
    # Social platforms recognised in a contact block, matched lower-cased.
    social_hosts: tuple[str, ...] = (
        "facebook.com", "instagram.com", "twitter.com", "linkedin.com", "youtube.com")
    # Attempts per page that count; later attempts belong to another run.
    max_attempts: int = 3
    # File-name patterns of the per-part outputs.
    results_file: str = "company_results_part_{part}.csv"
    failures_file: str = "failed_companies_part_{part}.csv"
    progress_file: str = "checkpoint_part_{part}.json"
    retry_progress_file: str = "checkpoint_failed_part_{part}.json"
    extra: dict = field(default_factory=dict)

    @property
    def search_prefix(self) -> str:
        return self.base_url + self.search_path


DEFAULT_RULES = SiteRules()
