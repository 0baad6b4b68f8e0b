"""DataFrame-in, DataFrame-out operators over links, clicks and requests."""
