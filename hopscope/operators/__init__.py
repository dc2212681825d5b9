"""Traffic and topology analyses, implemented as DataFrame transformations."""
