-- The levels and functions that an occupation may have.
SELECT ['Management', 'Core SCM Professional', 'SCM-Adjacent Analytical', 'Operational/Support',
        'Other'] AS levels,
       ['Procurement & Sourcing', 'Transportation & Logistics', 'Supply Chain Planning',
        'Production Planning', 'Supply Chain Analysis', 'Process Optimization',
        'General Operations', 'Other SCM Functions'] AS functions
