-- uses: gate_results
SELECT * EXCLUDE (position),
    if(passed, 'PASS', 'FAIL') AS verdict,
    bool_and(passed) OVER () AS quality_passed,
    ['Recalls without a usable initiation date appear in no mart.',
     'A terminated recall that still reads Ongoing inflates counts of open recalls.',
     'Recalls that cannot be placed in any state are missing from the state rates.',
     'One spelling per firm suggests that spellings are not being merged.',
     'Too few serious recalls points to a partial load or changed class labels.'][position] AS note
FROM gate_results
