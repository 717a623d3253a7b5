"""The six data marts over the star schema, each with a strict and a left join variant that keeps unmatched trips."""
