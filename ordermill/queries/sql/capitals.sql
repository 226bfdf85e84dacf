-- The 50 US state capitals and Washington.
SELECT unnest([
    'albany', 'annapolis', 'atlanta', 'augusta', 'austin', 'baton rouge', 'bismarck', 'boise', 'boston',
    'carson city', 'charleston', 'cheyenne', 'columbia', 'columbus', 'concord', 'denver', 'des moines', 'dover',
    'frankfort', 'harrisburg', 'hartford', 'helena', 'honolulu', 'indianapolis', 'jackson', 'jefferson city',
    'juneau', 'lansing', 'lincoln', 'little rock', 'madison', 'montgomery', 'montpelier', 'nashville',
    'oklahoma city', 'olympia', 'phoenix', 'pierre', 'providence', 'raleigh', 'richmond', 'sacramento', 'salem',
    'salt lake city', 'santa fe', 'springfield', 'st paul', 'tallahassee', 'topeka', 'trenton', 'washington'
]) AS capital
