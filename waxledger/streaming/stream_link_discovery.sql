SELECT DISTINCT url, action FROM ${listing_links}
