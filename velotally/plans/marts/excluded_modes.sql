-- The travel modes that staging leaves out of each programme.
SELECT 'strategic' AS programme, 'Pedestrians' AS travel_mode
UNION ALL
SELECT
    'cycleways',
    unnest([
        'All motor vehicles',
        'Buses',
        'Cars',
        'Coaches',
        'Heavy goods vehicles (HGVs)',
        'Light goods vehicles (LGVs)',
        'Medium goods vehicles (MGVs)',
        'Motorcycles',
        'Taxis'
    ])
