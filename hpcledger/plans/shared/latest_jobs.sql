-- Each job's latest sighting, with what is derived from it.
SELECT *, year(ctime)::INTEGER AS year, 'q' || quarter(ctime) AS quarter,
       date_sub('second', ctime, coalesce(stime, TIMESTAMP '2024-05-16')) AS waittime,
       ncpus::DOUBLE * walltime AS core_seconds,
       cputime / nullif(ncpus::DOUBLE * walltime, 0) AS cpuutil,
       CASE WHEN ncpus > 1024 THEN 'L' WHEN ncpus > 128 THEN 'M' WHEN ncpus > 16 THEN 'S'
            WHEN ncpus > 2 THEN 'XS' WHEN ncpus > 0 THEN 'XXS' END AS ncpusbin
FROM job_records
QUALIFY row_number() OVER (PARTITION BY jobid, year(ctime) ORDER BY mtime DESC, record_id DESC) = 1
