"""Hall floor analysis: floor plans, model placement and the effect of seat position on payout."""
