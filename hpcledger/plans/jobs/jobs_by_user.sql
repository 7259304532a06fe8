-- uses: latest_jobs
SELECT year, jobid, username, project, queue, jobname, ctime, ncpus, walltime, exitstatus
FROM latest_jobs
WHERE status = 'F' AND username IN ('svc_flow', 'svc_mover', 'svc')
