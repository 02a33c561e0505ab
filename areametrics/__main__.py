from areametrics.cli import main

raise SystemExit(main())
