-- Allocated credit lines with their net credit, and their branch under both names.
SELECT *, in_brnch_key AS so_brnch_key, so_rtdtl_crmoamt + rounded_allocated_adjustment AS net
FROM round_allocation
